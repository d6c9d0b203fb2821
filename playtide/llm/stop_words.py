"""Stop words, which are common in prose but rare in lists, markup and keyword spam."""

# The most frequent articles, prepositions, conjunctions, pronouns and auxiliaries, by language.
STOP_WORDS_BY_LANGUAGE = {
    "en": "a an and are as at be but by for from has have in is it not of on or that the this to "
    "was were which with",
    "de": "als auch auf das dem den der des die ein eine es für im in ist mit nicht sich sie und "
    "von zu",
    "fr": "à au avec ce dans de des du en est et il la le les ne par pas pour que qui sur un une",
    "es": "a al como con de del el en es la las lo los no para por que se su un una y",
}

STOP_WORDS = tuple(
    sorted(
        {word for words in STOP_WORDS_BY_LANGUAGE.values() for word in words.split()}
    )
)
