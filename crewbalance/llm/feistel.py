"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

Uses an alternating Feistel network with SHA-256 as the round function (Black and Rogaway, 2002). It is
intended for pseudonymization and is not a certified cipher.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat_ws,
    conv,
    expr,
    instr,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    split,
    substring,
    transform,
    when,
    zip_with,
)

ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, no matter how many times `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def permute(digits: Column, radices: Column, key: str) -> Column:
    """Map a digit array to another, keeping each digit below its radix. Bijective for fixed radices and key.

    Even and odd indices form the two Feistel halves. Each round adds a hash of one half to the other.
    """

    def run_round(state: Column, round_num: Column, bases: Column) -> Column:
        fixed_half = F.filter(state, lambda _, index: index % 2 != round_num % 2).cast(
            "string"
        )
        seed = sha2(
            concat_ws("|", lit(key), round_num, bases.cast("string"), fixed_half), 256
        )

        def shift_digit(digest: Column, digit: Column, index: Column) -> Column:
            offset = conv(
                substring(sha2(concat_ws("|", digest, index), 256), 1, 15), 16, 10
            ).cast("long")
            return when(
                index % 2 == round_num % 2, (digit + offset) % bases[index]
            ).otherwise(digit)

        return let(
            seed,
            lambda digest: transform(
                state, lambda digit, index: shift_digit(digest, digit, index)
            ),
        )

    rounds = sequence(lit(1), lit(ROUNDS))
    initial_state = digits.cast("array<long>")
    return let(
        radices,
        lambda bases: aggregate(
            rounds,
            initial_state,
            lambda state, round_num: run_round(state, round_num, bases),
        ),
    )


def permute_text(text: Column, alphabets: Sequence[str], key: str) -> Column:
    """Apply a format-preserving permutation to a whole string, keeping each character within its alphabet.

    Characters outside `alphabets` are left unchanged and do not affect the permutation.
    """
    charset = "".join(alphabets)
    offsets, sizes = (
        expr(
            f"array({', '.join(str(fn(alphabet)) for alphabet in alphabets for _ in alphabet)})"
        )
        for fn in (charset.index, len)
    )

    def permute_chars(codes: Column) -> Column:
        radices = transform(codes, lambda code: sizes[code])
        digits = permute(
            transform(codes, lambda code: code - offsets[code]), radices, key
        ).cast("array<int>")
        return zip_with(
            codes,
            digits,
            lambda code, digit: substring(lit(charset), offsets[code] + digit + 1, 1),
        )

    def replace_matches(value: Column) -> Column:
        matches = regexp_extract_all(value, lit(f"[{charset}]"), 0)
        codes = transform(matches, lambda char: instr(lit(charset), char) - 1)
        return interleave(split(value, f"[{charset}]"), let(codes, permute_chars))

    return let(text, replace_matches)


def interleave(separators: Column, tokens: Column) -> Column:
    """Concatenate `separators` and `tokens` alternately. `separators` has one more element than `tokens`."""
    return array_join(
        zip_with(
            separators, tokens, lambda separator, token: concat_ws("", separator, token)
        ),
        "",
    )
