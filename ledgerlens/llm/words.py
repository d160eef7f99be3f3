"""Word-level work inside tasks: texts are taken in blocks of bounded size and
every distinct word is computed once per worker, whatever its frequency."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np

# Words a worker remembers before it starts afresh; about 30 MB.
REMEMBERED_WORDS = 150_000
# Characters of text handled at once (a single longer text is one block).
BLOCK_CHARS = 1 << 19


def blocks(texts: Iterable[str | bytes | None], size: int = BLOCK_CHARS) -> Iterator[list]:
    """Consecutive runs of ``texts`` with about ``size`` characters each.
    A missing text counts as empty."""
    block, chars = [], 0
    for text in texts:
        text = text or ""
        block.append(text)
        chars += len(text)
        if chars >= size:
            yield block
            block, chars = [], 0
    if block:
        yield block


def look_up(words: list, known: dict, compute: Callable[[list], Iterable], limit: int = REMEMBERED_WORDS) -> list:
    """The value (never None) of every word, computing each word that is not
    ``known`` once."""
    found = list(map(known.get, words))
    gaps = [i for i, value in enumerate(found) if value is None]
    if gaps:
        new = list({words[i] for i in gaps})
        fresh = dict(zip(new, compute(new)))
        for i in gaps:
            found[i] = fresh[words[i]]
        if len(known) + len(fresh) > limit:
            known.clear()
        known.update(fresh)
    return found
