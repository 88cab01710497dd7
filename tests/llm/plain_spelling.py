"""Brute-force reference for spelling variants that tries every single edit of every word."""

import re
from collections import Counter
from collections.abc import Iterable


def reference_words(text: str | None) -> list[str]:
    words = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [word.encode().lower().decode() for word in words]


def generate_single_edits(word: str, alphabet: set[str]) -> set[str]:
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    affixes = (
        (prefix, suffix) for prefix, rest in splits for suffix in (rest, rest[1:])
    )
    return {
        prefix + letter + suffix
        for prefix, suffix in affixes
        for letter in {"", *alphabet}
    } - {word}


def reference_variants(
    words: Iterable[str], min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    """Return sorted (word, form, root, n, n_near, form_n) rows."""
    counts = {
        w: n
        for w, n in Counter(words).items()
        if len(w) >= min_length and n >= min_count
    }
    alphabet = set("".join(counts))
    neighbors = {
        word: generate_single_edits(word, alphabet) & counts.keys() for word in counts
    }
    forms = {}
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        forms[word] = best if counts.get(best, 0) >= 2 * counts[word] else None

    def find_root(word: str) -> str:
        return word if forms[word] is None else find_root(forms[word])

    return sorted(
        (
            word,
            forms[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(forms[word]),
        )
        for word, n in counts.items()
    )
