"""Unicode-aware string expressions for short texts."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    concat,
    concat_ws,
    java_method,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    translate,
    when,
)

from foldwise.functions.word_lists import WordList

# Java's \w and \s only match ASCII, so use explicit Unicode classes.
WORD_CHARACTERS = r"\p{L}\p{N}_"
WORD = f"[{WORD_CHARACTERS}]"
NON_SPACE = r"\P{IsWhite_Space}"
APOSTROPHES = "'’"

# Markup that carries no sentiment, in removal order.
MARKUP_PATTERNS = (
    f"http{NON_SPACE}+|www{NON_SPACE}+",
    f"@{WORD}+",
    f"(?<!{WORD})rt(?!{WORD})",
)

# Style features that count regex matches in the raw text.
STYLE_PATTERNS = {
    "word_count": f"{NON_SPACE}+",
    "url_count": f"http{NON_SPACE}+",
    "mention_count": f"@{WORD}+",
    "hashtag_count": f"#{WORD}+",
    "exclamation_count": "!",
    "question_count": r"\?",
}
STYLE_FEATURES = ("char_count", *STYLE_PATTERNS, "uppercase_ratio", "emoji_count")


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a pattern, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def words(text: Column) -> Column:
    """Extract words made of two or more letters, numbers or underscores."""
    return extract_matches(text, WORD + "{2,}")


def lowercase(text: Column) -> Column:
    """Lowercase text using Unicode's default rules; null becomes an empty string."""
    # Spark's lower() calls the same method, but first blocks all tasks on a new executor while it
    # builds a title-case table. Replace "I" up front, as a Turkish locale maps it to a dotless i.
    safe_text = replace(coalesce(text, lit("")), lit("I"), lit("i"))
    return java_method(
        lit("com.ibm.icu.lang.UCharacter"), lit("toLowerCase"), safe_text
    )


def strip_accents(text: Column) -> Column:
    """Apply NFKD and drop combining marks: ``café`` -> ``cafe``, ``ﬁ`` -> ``fi``."""
    # Spark SQL has no Unicode normalization function, so call the bundled ICU library.
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(True)
    )
    has_non_ascii = octet_length(text) > F.length(text)
    return when(has_non_ascii, regexp_replace(decomposed, r"\p{M}+", "")).otherwise(
        text
    )


def strip_markup(text: Column) -> Column:
    """Remove URLs, mentions and the retweet marker from lowercase text."""
    for pattern in MARKUP_PATTERNS:
        text = regexp_replace(text, pattern, "")
    return text


def strip_hash_signs_and_digits(text: Column) -> Column:
    """Turn ``#word`` into ``word`` and remove decimal digits of any script."""
    return regexp_replace(text, rf"#(?={WORD})|\p{{Nd}}+", "")


def split_tokens(text: Column) -> Column:
    """Tokenize text into words (including apostrophes) and the separators between them."""
    word_chars = WORD_CHARACTERS + APOSTROPHES
    return extract_matches(text, f"[{word_chars}]+|[^{word_chars}]+")


def replace_tokens(
    tokens: Column, word_list: WordList, separator: str = "", padding: str = ""
) -> Column:
    """Replace tokens found in ``word_list``, pad replacements on both sides, and join as text."""

    def replace_token(token: Column, replacement: Column) -> Column:
        padded = (
            concat(lit(padding), replacement, lit(padding)) if padding else replacement
        )
        return coalesce(padded, token)

    return concat_ws(separator, word_list.rewrite(tokens, replace_token))


def count_pieces(tokens: Column, word_list: WordList) -> Column:
    """Count the tokens that appear in ``word_list``."""
    return size(
        array_compact(word_list.rewrite(tokens, lambda _, replacement: replacement))
    )


def remove_tokens(
    tokens: Column, blocklist: WordList, allowlist: Collection[str] = ()
) -> Column:
    """Remove tokens in ``blocklist`` unless in ``allowlist``, preserving order and duplicates."""

    def keep_if_allowed(token: Column, replacement: Column) -> Column:
        return when(replacement.isNull() | token.isin(sorted(allowlist)), token)

    return array_compact(blocklist.rewrite(tokens, keep_if_allowed))


def extract_style_features(text: Column, emoji: WordList) -> dict[str, Column]:
    """Compute the nine ``STYLE_FEATURES`` from raw text. Emoji are counted by code point."""
    length = F.length(text)
    emoji_chars = emoji.single_characters()
    return {
        "char_count": length,
        **{
            name: regexp_count(text, lit(pattern))
            for name, pattern in STYLE_PATTERNS.items()
        },
        "uppercase_ratio": regexp_count(text, lit(r"\p{Lu}")) / (length + 1),
        "emoji_count": length - F.length(translate(text, emoji_chars, "")),
    }
