"""Parse HTML tables with regular expressions.

The patterns use possessive quantifiers so that a long page cannot overflow the regex engine's stack.
"""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtide.functions.columns import Expression, as_column
from playtide.functions.parsing import strip_whitespace

ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
TAG_PATTERN = rf"</?[A-Za-z]{ATTRIBUTES_PATTERN}>"
HIDDEN_CONTENT_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)(?=[\s>]).*?(?:</\1\s*>|\z))"
)
MAX_CODE_POINT = 0x10FFFF

# Numeric character references and legacy named entities are recognized without a trailing semicolon.
LEGACY_ENTITY_PATTERN = "|".join(
    sorted((name for name in html5 if ";" not in name), key=len, reverse=True)
)
TEXT_OR_ENTITY_PATTERN = (
    rf"&#\d++;?|&#[xX]\p{{XDigit}}++;?|&\w++;|&(?:{LEGACY_ENTITY_PATTERN})?|[^&]++"
)

# End tags are optional for cells and rows. Any of these tags, opening or closing, implicitly closes them.
ROW_CLOSING_TAGS = "tr|thead|tbody|tfoot|caption|colgroup|table"
CLOSING_TAGS_BY_ELEMENT = {
    "tr": ROW_CLOSING_TAGS,
    "td": f"td|th|{ROW_CLOSING_TAGS}",
    "th": f"td|th|{ROW_CLOSING_TAGS}",
}


def strip_hidden_content(html: Expression) -> Column:
    """Remove comments, scripts and styles, which may contain text that looks like tags."""
    return F.regexp_replace(as_column(html), HIDDEN_CONTENT_PATTERN, "")


def elements(html: Expression, tag: str) -> Column:
    """Extract the inner HTML of every ``tag`` element. Unclosed elements follow HTML's implied end tags."""
    start_tag, end_tag = (
        rf"(?:{names})(?=[\s/>])"
        for names in (tag, CLOSING_TAGS_BY_ELEMENT.get(tag, tag))
    )
    pattern = rf"(?i)<{start_tag}{ATTRIBUTES_PATTERN}>((?:[^<]++|<(?!/?{end_tag}))*+)"
    return F.regexp_extract_all(as_column(html), F.lit(pattern), 1)


def extract_element_texts(html: Expression, tag: str) -> Column:
    """Extract the text of every ``tag`` element: strip inner tags, decode entities and trim whitespace."""
    texts = F.transform(
        elements(html, tag),
        lambda inner_html: F.regexp_replace(inner_html, TAG_PATTERN, ""),
    )
    return F.transform(texts, lambda text: strip_whitespace(decode_entities(text)))


def decode_entities(text: Column) -> Column:
    """Decode entities like ``&amp;``, ``&#43;`` and ``&#x2B;`` in one pass; leave unknown ones unchanged."""
    tokens = F.regexp_extract_all(text, F.lit(TEXT_OR_ENTITY_PATTERN), 0)
    decoded = F.transform(
        tokens, lambda token: F.coalesce(_decode_entity(token), token)
    )
    return F.when(text.contains("&"), F.array_join(decoded, "")).otherwise(text)


def _decode_entity(token: Column) -> Column:
    named_entities = {f"&{name}": text for name, text in html5.items()}
    entity_map = F.from_json(F.lit(json.dumps(named_entities)), "MAP<STRING, STRING>")
    code_point = F.coalesce(
        F.regexp_substr(token, F.lit(r"(?<=^&#)\d{1,8}(?=;?$)")),
        F.conv(
            F.regexp_substr(token, F.lit(r"(?<=^&#[xX])\p{XDigit}{1,8}(?=;?$)")), 16, 10
        ),
    ).cast("bigint")
    character = F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
    decoded_numeric = F.when(code_point.between(1, MAX_CODE_POINT), character)
    return F.when(token.startswith("&#"), decoded_numeric).when(
        token.startswith("&"), F.try_element_at(entity_map, token)
    )
