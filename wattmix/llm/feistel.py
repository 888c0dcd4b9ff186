"""A keyed, reversible permutation of mixed-radix numbers, as a Spark expression."""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    lit,
    pmod,
    sha2,
    transform,
    when,
    xxhash64,
)

from wattmix.llm.corpus import let

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """An alternating Feistel network that splits symbols into even- and odd-indexed halves.

    Each round adds a keystream to one half, modulo each symbol's radix. The keystream is derived
    from the SHA-256 of the key and the other half. This is a bijection for any combination of
    radices, so the output always preserves the input format. ``inverse`` reverses the rounds.
    """

    key: str = field(repr=False)
    inverse: bool = False

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError("The key must not be empty")

    def permute(self, symbols: Column, radices: Column, tweak: Column) -> Column:
        """Permute an array of integers, each below its radix. The tweak selects the permutation."""
        key_digest = lit(hashlib.sha256(self.key.encode()).hexdigest())
        direction = -1 if self.inverse else 1

        def apply_round(state: Column, round_idx: Column, moduli: Column) -> Column:
            fixed_half = F.filter(state, lambda _, idx: idx % 2 != round_idx % 2)
            inputs = concat(array(round_idx), moduli, fixed_half).cast("array<string>")
            seed = concat_ws("|", key_digest, tweak, inputs)

            def shift_symbol(digest: Column, symbol: Column, idx: Column) -> Column:
                shift = pmod(xxhash64(digest, idx), moduli[idx]) * direction
                shifted = pmod(symbol + shift, moduli[idx]).cast("int")
                return when(idx % 2 == round_idx % 2, shifted).otherwise(symbol)

            return let(
                sha2(seed, 256),
                lambda digest: transform(
                    state, lambda x, idx: shift_symbol(digest, x, idx)
                ),
            )

        round_indices = lit(list(range(ROUNDS))[::direction])
        initial_state = symbols.cast("array<int>")
        return let(
            radices,
            lambda moduli: aggregate(
                round_indices,
                initial_state,
                lambda state, n: apply_round(state, n, moduli),
            ),
        )
