"""Naive single-process reference implementations for verifying the Spark text processing steps."""

import hashlib
import math
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

import regex

WORD = r"[\p{L}\p{N}_]"

LexiconByKind = Mapping[str, Mapping[str, str]]


def group_lexicon_by_kind(lexicon_rows: Iterable[Mapping[str, str]]) -> LexiconByKind:
    lexicon = defaultdict(dict)
    for row in lexicon_rows:
        lexicon[row["kind"]][row["term"]] = row["replacement"]
    return lexicon


def expand_text(text: str | None, lexicon: LexiconByKind) -> tuple[str, int, int]:
    segments = regex.split(r"([\p{L}\p{N}_'’]+)", (text or "").lower())
    expanded = "".join(
        lexicon["contraction"].get(segment, segment) for segment in segments
    )
    parts, position, emoji_count = [], 0, 0
    while position < len(expanded):
        matches = [
            term for term in lexicon["emoji"] if expanded.startswith(term, position)
        ]
        longest_match = max(matches, key=len, default="")
        parts.append(
            f" {lexicon['emoji'][longest_match]} "
            if longest_match
            else expanded[position]
        )
        position += len(longest_match) or 1
        emoji_count += bool(longest_match)
    return (
        "".join(parts),
        sum(segment in lexicon["contraction"] for segment in segments),
        emoji_count,
    )


def clean_text(raw_text: str | None, lexicon: LexiconByKind) -> str:
    text = regex.sub(
        r"(http|www)\P{White_Space}+", "", expand_text(raw_text, lexicon)[0]
    )
    text = regex.sub(f"@{WORD}+", "", text)
    text = "".join(
        segment for segment in regex.split(f"({WORD}+)", text) if segment != "rt"
    )
    text = " ".join(
        lexicon["slang"].get(t, t) for t in regex.split(r"\p{White_Space}+", text)
    )
    text = "".join(c for c in regex.sub(f"#(?={WORD})", "", text) if not c.isdecimal())
    stop_words = set(lexicon["stop"]) - {"not", "no", "never", "very", "but"}
    tokens = [
        t for t in regex.findall(f"{WORD}+", text) if len(t) > 1 and t not in stop_words
    ]
    return " ".join(lexicon["lemma"].get(token, token) for token in tokens)


def terms(text: str) -> Counter:
    decomposed = unicodedata.normalize("NFKD", text.lower())
    unaccented = "".join(
        c for c in decomposed if not unicodedata.category(c).startswith("M")
    )
    words = regex.findall(WORD + "{2,}", unaccented)
    return Counter(
        " ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)
    )


def get_labelled_tweets(tweets: Iterable[Mapping]) -> dict[int, tuple[int, str]]:
    valid_tweets = (
        t for t in tweets if t["text"] is not None and t["polarity"] in (0, 2, 4)
    )
    return {
        tweet["id"]: (tweet["polarity"] // 2, tweet["text"]) for tweet in valid_tweets
    }


def assign_splits(tweets: Mapping[int, tuple[int, str]]) -> dict[int, str]:
    splits = {}
    for label in range(3):
        ids = [
            tweet_id
            for tweet_id, (tweet_label, _) in tweets.items()
            if tweet_label == label
        ]
        ids.sort(
            key=lambda tweet_id: hashlib.md5(f"42:{tweet_id}".encode()).hexdigest()
        )
        for rank, tweet_id in enumerate(ids):
            split_index = sum(rank >= len(ids) * cutoff // 100 for cutoff in (70, 85))
            splits[tweet_id] = ("train", "val", "test")[split_index]
    return splits


def build_vocabulary(texts: list[str], max_terms: int = 50_000) -> list[tuple]:
    """Return the vocabulary as ``(term, term_index, total, df, idf)`` rows."""
    term_counts, doc_freqs = Counter(), Counter()
    for counts in map(terms, texts):
        term_counts.update(counts)
        doc_freqs.update(counts.keys())
    ranked_terms = sorted(
        (t for t in term_counts if doc_freqs[t] >= 2),
        key=lambda t: (-term_counts[t], t),
    )
    return [
        (
            t,
            index,
            term_counts[t],
            doc_freqs[t],
            math.log((1 + len(texts)) / (1 + doc_freqs[t])) + 1,
        )
        for index, t in enumerate(sorted(ranked_terms[:max_terms]))
    ]


def weights(text: str, idf: Mapping[str, float]) -> dict[str, float]:
    tfidf = {t: (1 + math.log(n)) * idf[t] for t, n in terms(text).items() if t in idf}
    return {term: value / math.hypot(*tfidf.values()) for term, value in tfidf.items()}
