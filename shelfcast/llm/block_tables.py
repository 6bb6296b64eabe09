"""Minimum-cost edit scripts that make conversation turns alternate, using Four-Russians tables.

Each turn is encoded as one symbol: its role and truncation status, or a forced deletion. The
dynamic program runs from the last turn to the first and tracks the remaining cost from each state
of the pattern `(s?(ua)+)?`. Once normalised by subtracting their minimum, these cost vectors take
few distinct values. The transition for every block of symbols and every vector is therefore
precomputed, and a conversation needs one lookup per block (Masek and Paterson, 1980).

Traceback runs forward from the first turn, expanding one block at a time. The exact remaining cost
is always known, so choosing the smallest edit code that preserves optimality gives the
lexicographically smallest (ASCII) minimum-cost script, even when a tie spans blocks.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST = 3
INSERT_COST = 2
REROLE_COST = 2
TRUNCATED_COST = 1

# A turn is encoded as its role's initial, in upper case if truncated. `o` is any other role.
ROLES = "suao"
MUST_GO, PADDING = "x", "_"
SYMBOLS = ROLES + ROLES.upper() + MUST_GO + PADDING
BLOCK = 4

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# (expected role, next state) for each state.
_EXPECTED_TRANSITIONS = (
    ("u", AFTER_USER),
    ("u", AFTER_USER),
    ("a", AFTER_ASSISTANT),
    ("u", AFTER_USER),
)
_TERMINAL_COSTS = (0, 2 * INSERT_COST, INSERT_COST, 0)
_CODES = bytes.maketrans(SYMBOLS.encode(), bytes(range(len(SYMBOLS))))

Costs = tuple[int, ...]


def _consuming_edits(state: int, symbol: str) -> Iterator[tuple[str, int, int]]:
    """Yield (edit, cost, next state) for each edit that consumes the symbol."""
    if symbol == PADDING:
        yield "", 0, state
        return
    yield DELETE, DELETE_COST, state
    if symbol != MUST_GO:
        (expected_role, next_state), truncation_cost = (
            _EXPECTED_TRANSITIONS[state],
            TRUNCATED_COST * symbol.isupper(),
        )
        if symbol.lower() == expected_role:
            yield KEEP, truncation_cost, next_state
        else:
            yield REROLE, truncation_cost + REROLE_COST, next_state
        if symbol.lower() == "s" and state == START:
            yield KEEP, truncation_cost, AFTER_SYSTEM


def _best_edit_scripts(symbol: str, suffix_costs: Costs) -> list[tuple[int, str, int]]:
    """Return the optimal (remaining cost, edits for this symbol, next state) for each state.

    Two consecutive insertions return to the same expected role, so at most one is considered.
    """

    def iter_candidates(state: int) -> Iterator[tuple[int, str, int]]:
        for edit, cost, next_state in _consuming_edits(state, symbol):
            yield cost + suffix_costs[next_state], edit, next_state
        for edit, cost, next_state in _consuming_edits(
            _EXPECTED_TRANSITIONS[state][1], symbol
        ):
            yield INSERT_COST + cost + suffix_costs[
                next_state
            ], INSERT + edit, next_state

    return [min(iter_candidates(state)) for state in STATES]


class BlockTables:
    """Transition tables of normalised cost vectors, for single symbols and blocks of symbols."""

    def __init__(self, block: int = BLOCK):
        self.block = block
        self.vectors: list[Costs] = [_TERMINAL_COSTS]
        self._before_symbol = []
        self._scripts = []
        symbol_costs = []
        for suffix_costs in self.vectors:
            best_edits = [
                _best_edit_scripts(symbol, suffix_costs) for symbol in SYMBOLS
            ]
            costs = [[cost for cost, _, _ in by_state] for by_state in best_edits]
            self._before_symbol.append([self._number(vector) for vector in costs])
            self._scripts.append(
                [[option[1:] for option in by_state] for by_state in best_edits]
            )
            symbol_costs.append([min(vector) for vector in costs])

        # Axis 0 is the vector ID after a block; the other axes are its symbols in reverse order.
        vector_ids = np.arange(len(self.vectors))
        costs = np.zeros_like(vector_ids)
        for _ in range(block):
            costs = costs[..., None] + np.array(symbol_costs)[vector_ids]
            vector_ids = np.array(self._before_symbol)[vector_ids]
        self._before_block = vector_ids.astype(np.int16)
        self._block_costs = costs.astype(np.int16)

    def repair(self, symbols: str) -> tuple[int, list[str]]:
        """Return the minimum cost and each turn's script: its edit code plus adjacent insertions."""
        codes = (
            (symbols + PADDING * (-len(symbols) % self.block))
            .encode()
            .translate(_CODES)
        )
        block_starts = range(0, len(codes), self.block)
        vector_id, cost, suffix_ids = 0, 0, []
        for start in reversed(block_starts):
            suffix_ids.append(vector_id)
            table_index = (vector_id, *codes[start : start + self.block][::-1])
            vector_id = self._before_block.item(table_index)
            cost = cost + self._block_costs.item(table_index)

        state, scripts = START, []
        for start in block_starts:
            for code, suffix_id in self._expanded(
                codes[start : start + self.block], suffix_ids.pop()
            ):
                script, state = self._scripts[suffix_id][code][state]
                scripts.append(script)
        del scripts[len(symbols) :]
        if scripts:
            scripts[-1] += INSERT * (_TERMINAL_COSTS[state] // INSERT_COST)
        return cost + self.vectors[vector_id][START], scripts

    def _expanded(self, block: bytes, vector_id: int) -> Iterator[tuple[int, int]]:
        """Pair each symbol with the ID of the cost vector after it, given the ID after the block."""
        steps = []
        for code in reversed(block):
            steps.append((code, vector_id))
            vector_id = self._before_symbol[vector_id][code]
        return reversed(steps)

    def _number(self, costs: list[int]) -> int:
        vector = tuple(cost - min(costs) for cost in costs)
        if vector not in self.vectors:
            self.vectors.append(vector)
        return self.vectors.index(vector)


@cache
def block_tables() -> BlockTables:
    """Return the lookup tables, built once per process."""
    return BlockTables()
