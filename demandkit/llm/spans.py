"""Stretches of a text, given as kind, start and end in code points."""

from __future__ import annotations

from collections.abc import Iterable

Span = tuple[str, int, int]


def add_free(spans: list[Span], found: Iterable[Span], length: int) -> None:
    """Add the found spans that overlap none of ``spans`` and no earlier find.

    ``length`` is that of the text. The time taken grows with the lengths of
    the spans, not with the number of their pairs.
    """
    taken = None
    for span in found:
        if taken is None:
            taken = bytearray(length)
            for _, start, end in spans:
                taken[start:end] = b"\1" * (end - start)
        _, start, end = span
        if taken.find(1, start, end) < 0:
            taken[start:end] = b"\1" * (end - start)
            spans.append(span)


def masked(text: str, spans: Iterable[Span], mask: str) -> str:
    """``text`` with every stretch that spans cover replaced by ``mask``.

    ``spans`` is ordered by start; spans that overlap are replaced as one.
    """
    parts, upto = [], 0
    for _, start, end in spans:
        if start >= upto:
            parts += [text[upto:start], mask]
        upto = max(upto, end)
    return "".join([*parts, text[upto:]])
