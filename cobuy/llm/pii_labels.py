"""Generate labelled spans for training the tagger on an unannotated corpus.

Corpus excerpts are labelled with the regex patterns, then augmented with synthetic PII (including
formats that no pattern covers) and hard negatives, such as ordinary numbers.
"""

from __future__ import annotations

import re
import string
from random import Random

import pyarrow as pa

from cobuy.llm.pii_patterns import PATTERNS, find_pattern_spans
from cobuy.llm.tagger import Span

KINDS = (*PATTERNS, "secret")

# Templates for synthetic values. <d3> is three digits and <w2-9> a word of two to nine letters; x
# is hexadecimal, U uppercase alphanumeric, and m mixed-case alphanumeric. If a template has square
# brackets, only the bracketed part is labelled as PII.
_PII_TEMPLATES = {
    "email": (
        "<w3-9>@<w3-8>.<w2-3>",
        "<w2-8>.<w3-8>@<w3-8>.<w3-7>.<w2-3>",
        "<w3-8>.<d1-3>@<w3-6><d1>.<w4-8>.<w2-3>",
        "<w3-8>_<w2-6><d2>@<w3-7>-<w3-6>.<w2-3>",
        "<w3-9>(at)<w3-8>.<w2-3>",
        "<w3-9> (at) <w3-8> (dot) <w2-3>",
    ),
    "ip": (
        "<d1-3>.<d1-3>.<d1-3>.<d1-3>",
        "<d2-3>.<d2-3>.<d2-3>.<d2-3>",
        "<x4>:<x3-4>:<x1-4>:<x4>:<x2-4>:<x4>:<x3-4>:<x4>",
    ),
    "card": ("<d16>", "<d15>", "<d4> <d4> <d4> <d4>", "<d4>-<d4>-<d4>-<d4>"),
    "phone": (
        "+<d1> (<d3>) <d3>-<d4>",
        "+<d2> <d2-3> <d3-4> <d4>",
        "+<d1>-<d3>-<d3>-<d4>",
        "+<d11-12>",
        "(<d3>) <d3>-<d4>",
        "<d3>-<d3>-<d4>",
    ),
    "secret": (
        "password=[<x12-20>]",
        "password=[<m10-18>]",
        'token = "[<x32-40>]"',
        "api_key: [<m20-32>]",
        "AKIA<U16>",
    ),
}
_NEGATIVE_TEMPLATES = (
    "<d1-4>",
    "<d4>.",
    "<d1>.<d1>.",
    "version <d1>.",
    "Version <d1>.<d1-2>",
    "v<d1>.<d1-2>.<d1>",
    "<d4>-<d2>-<d2>",
    "<d2>/<d2>/<d4>",
    "<d2>:<d2>",
    "$<d1-3>.<d2>",
    "<d1-3>,<d3>",
    "<d2>%",
    "(<d4>)",
    "(c) <d4>",
    "(<w2-8>)",
    '"<w3-9>"',
    "<w1-5> = <d1-2>",
    "<w3-8>:",
    "<w3-8>-<w3-8>",
    "<w3-8><d1-3>",
    "https://www.<w4-9>.<w3>/<w3-8>",
)
_ALPHABETS = {
    "d": string.digits,
    "w": string.ascii_lowercase,
    "x": string.digits + "abcdef",
    "U": string.ascii_uppercase + string.digits,
    "m": string.ascii_letters + string.digits,
}

# Label credentials already in the corpus, or they would become negative training examples.
_CREDENTIAL = re.compile(
    r'(?:password|token|key)\s?[=:]\s?"?(\w{10,})|\b(AKIA[A-Z0-9]{16})\b'
)
_GAP_CHARS = (20, 90)


def label_excerpts(excerpts: list[str], seed: int = 0) -> list[tuple[str, list[Span]]]:
    """Return ``(text, spans)`` for each excerpt, plus an augmented copy of those without PII."""
    rng = Random(seed)
    examples = []
    for text, spans in zip(
        excerpts, find_pattern_spans(pa.array(excerpts, pa.string()))
    ):
        secret_spans = [
            match.span(match.lastindex) for match in _CREDENTIAL.finditer(text)
        ]
        spans += [(KINDS.index("secret"), *span) for span in secret_spans]
        examples.append((text, spans))
        if not spans:
            examples.append(_inject_synthetic_values(text, rng))
    return examples


def _inject_synthetic_values(text: str, rng: Random) -> tuple[str, list[Span]]:
    augmented = ""
    spans = []
    next_offset = rng.randrange(-_GAP_CHARS[0], _GAP_CHARS[1])
    for word in text.split(" "):
        if len(augmented) >= next_offset:
            kind = rng.choice([*KINDS, None, None])
            template = rng.choice(_PII_TEMPLATES[kind] if kind else _NEGATIVE_TEMPLATES)
            parts = (
                re.split(r"[\[\]]", template) if "[" in template else ("", template, "")
            )
            prefix, value, suffix = (_fill_template(part, rng) for part in parts)
            start = len(augmented) + len(prefix)
            if kind:
                spans.append((KINDS.index(kind), start, start + len(value)))
            augmented += (
                prefix + value + suffix + rng.choice([" ", " ", " ", ". ", ", "])
            )
            next_offset = len(augmented) + rng.randrange(*_GAP_CHARS)
        augmented += word + " "
    if spans and rng.random() < 0.3:
        return augmented[: spans[-1][2]], spans
    return augmented[:-1], spans


def _fill_template(template: str, rng: Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

    return re.sub(r"<(\w)(\d+)(?:-(\d+))?>", fill_placeholder, template)
