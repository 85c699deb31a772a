"""The byte-pair encoding (BPE) merge rule used to compile the tokenizers' tables.

Both tokenizers rely on the same property: a token sequence is the BPE encoding of its text if and
only if every adjacent pair, encoded on its own, yields the same two tokens (Berglund and van der
Merwe, 2023).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import AnyStr

NO_MERGE_RANK = (1 << 31) - 1


def merge_steps(
    symbols: list[AnyStr], ranks: Mapping[tuple[AnyStr, AnyStr], int]
) -> Iterator[tuple[int, list[AnyStr]]]:
    """Yield (next merge rank, symbols) at each BPE step; the last rank is ``NO_MERGE_RANK``.

    The adjacent pair with the lowest rank is merged first, with ties going to the leftmost.
    """
    while True:
        pair_ranks = [ranks.get(pair, NO_MERGE_RANK) for pair in pairwise(symbols)]
        min_rank = min(pair_ranks, default=NO_MERGE_RANK)
        yield min_rank, symbols
        if min_rank == NO_MERGE_RANK:
            return
        pos = pair_ranks.index(min_rank)
        symbols = [*symbols[:pos], symbols[pos] + symbols[pos + 1], *symbols[pos + 2 :]]
