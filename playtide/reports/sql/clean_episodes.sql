-- uses: discount_effect
SELECT * FROM discount_effect WHERE sale_outcome IS NOT NULL AND NOT post_window_confounded
