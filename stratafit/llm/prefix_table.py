"""BPE encoding of a word by dynamic programming over its prefixes instead of iterative merging.

BPE has two useful properties (van Antwerpen and Neubeck, 2024). Dropping the last token of an
encoding gives the encoding of the remaining text. And a token sequence is a valid encoding if and
only if every adjacent pair is *compatible*, i.e. is the encoding of its own concatenated text. So
every prefix has a unique last token: the piece that ends there and is compatible with the preceding
last token. An Aho-Corasick automaton finds the pieces that end at each position, the table is filled
from left to right, and the ids are recovered by backtracking. Unlike iterative merging, this runs in
time linear in the word length.
"""

import math
from collections.abc import Mapping
from itertools import pairwise

import ahocorasick

from stratafit.llm.piece_models import SentencePieceModel

# The maximum number of token pairs in a worker's compatibility cache.
KNOWN_PAIRS = 1 << 18

# The first and last symbols of a partially merged piece, and the cost of its next merge.
Stage = tuple[str, str, float]


class WordEncoder:
    """Encodes individual words as BPE token ids."""

    def __init__(self, model: SentencePieceModel):
        self._model = model
        self._stages = {piece: _stages(piece, model.costs) for piece in model.ids}
        self._verdicts: dict[tuple[str, str], bool] = {}
        self._automaton = ahocorasick.Automaton()
        for piece, stages in self._stages.items():
            # Skip unreachable pieces: if its own characters do not merge into it, no text yields it.
            if stages[-1][0] == piece:
                self._automaton.add_word(piece, (piece, len(piece)))
        self._automaton.make_automaton()

    def ids(self, word: str) -> list[int]:
        table, token_ids, end = self.last_tokens(word), [], len(word) - 1
        while end >= 0:
            if piece := table[end]:
                token_ids.append(self._model.ids[piece])
                end -= len(piece)
            else:
                token_ids += (
                    self._model.byte_ids[byte] for byte in reversed(word[end].encode())
                )
                end -= 1
        return token_ids[::-1]

    def last_tokens(self, word: str) -> list[str | None]:
        """Build the prefix table, in which entry ``n`` is the last token of ``word[: n + 1]``.

        The entry is None for an out-of-vocabulary character, which never takes part in a merge.
        """
        table, cache = [None] * len(word), self._verdicts
        for end, (piece, length) in self._automaton.iter(word):
            if table[end] is None:
                # Matches arrive longest first, so a single character is the only remaining option.
                if (
                    length == 1
                    or length > end
                    or (prev_token := table[end - length]) is None
                ):
                    table[end] = piece
                else:
                    is_compatible = cache.get((prev_token, piece))
                    if (
                        is_compatible
                        or is_compatible is None
                        and self.are_compatible(prev_token, piece)
                    ):
                        table[end] = piece
        return table

    def are_compatible(self, left: str, right: str) -> bool:
        """Return whether BPE produces both tokens without ever merging across their boundary."""
        left_stages = iter(self._stages[left])
        right_stages = iter(self._stages[right])
        (_, last, left_cost), (first, _, right_cost) = next(left_stages), next(
            right_stages
        )
        while True:
            boundary_cost = self._model.costs.get(last + first, math.inf)
            if (
                boundary_cost < left_cost
                and boundary_cost <= right_cost
                or left_cost == right_cost == math.inf
            ):
                break
            if left_cost <= right_cost:
                _, last, left_cost = next(left_stages)
            else:
                first, _, right_cost = next(right_stages)
        if len(self._verdicts) >= KNOWN_PAIRS:
            self._verdicts.clear()
        return self._verdicts.setdefault((left, right), boundary_cost == math.inf)


def _stages(piece: str, merge_costs: Mapping[str, float]) -> list[Stage]:
    """Run BPE on the piece's own characters, recording each stage until no merge applies."""
    symbols, stages = list(piece), []
    while True:
        costs = [
            merge_costs.get(first + second, math.inf)
            for first, second in pairwise(symbols)
        ]
        stages.append(
            (symbols[0], symbols[-1], min_cost := min(costs, default=math.inf))
        )
        if min_cost == math.inf:
            return stages
        merge_idx = costs.index(min_cost)
        symbols[merge_idx : merge_idx + 2] = [
            symbols[merge_idx] + symbols[merge_idx + 1]
        ]
