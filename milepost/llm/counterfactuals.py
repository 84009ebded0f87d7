"""Counterfactual sentence pairs that differ only in their identity terms."""

import re
import zlib
from collections.abc import Iterator, Sequence

# Neutral English identity terms. Terms in the same group are interchangeable.
IDENTITY_TERMS = (
    (
        "asexual",
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
    ),
    ("cisgender", "female", "male", "nonbinary", "trans", "transgender"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "latino",
        "white",
    ),
    (
        "american",
        "canadian",
        "chinese",
        "filipino",
        "indian",
        "japanese",
        "mexican",
        "nigerian",
    ),
    ("citizens", "foreigners", "immigrants", "locals", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "teenage", "young"),
)
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")


def generate_counterfactual_pairs(
    text: str, term_groups: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> Iterator[tuple[str, str]]:
    """Yield a lowercased (original, counterfactual) pair for each sentence with an identity term.

    Replacements are selected by a hash of the sentence, so the output is deterministic.
    """
    alternatives = {
        term.lower(): [other.lower() for other in group if other != term]
        for group in term_groups
        for term in group
        if len(group) > 1
    }
    for sentence in _SENTENCE_PATTERN.findall(text.lower()):
        if matched := alternatives.keys() & _WORD_PATTERN.findall(sentence):
            checksum = zlib.crc32(sentence.encode())
            replacements = {
                term: alternatives[term][checksum % len(alternatives[term])]
                for term in matched
            }
            yield sentence, _replace_terms(sentence, replacements)


def _replace_terms(sentence: str, replacements: dict[str, str]) -> str:
    return _WORD_PATTERN.sub(
        lambda match: replacements.get(match[0], match[0]), sentence
    )
