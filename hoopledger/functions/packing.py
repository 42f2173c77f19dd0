"""Lossless bit packing of int columns, each of which would otherwise take eight bytes in a shuffled row."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when

_VALUES_PER_WORD = 7


def pack_columns(col_names: Sequence[str]) -> list[Column]:
    """Pack int columns into struct fields, using one byte per value.

    If any value is outside ``[-127, 127]``, all values are stored in the ``unpacked`` field as a fallback.
    Two rows have equal packed fields if and only if their values are equal, including nulls.
    """

    def encode_word(word_cols: Sequence[str]) -> str:
        byte_exprs = (
            f"if({name} >= -127 AND {name} <= 127, {name} + 128L, 0L)"
            for name in word_cols
        )
        return " | ".join(
            f"shiftleft({expr}, {8 * byte_index})"
            for byte_index, expr in enumerate(byte_exprs)
        )

    cols_sql = ", ".join(col_names)
    words = [
        F.expr(f"{encode_word(batch)} AS word{i}")
        for i, batch in enumerate(batched(col_names, _VALUES_PER_WORD))
    ]
    out_of_range = F.expr(
        f"least(0, {cols_sql}) < -127 OR greatest(0, {cols_sql}) > 127"
    )
    return [*words, when(out_of_range, struct(*col_names)).alias("unpacked")]


def unpack_columns(struct_col: str, col_names: Sequence[str]) -> list[Column]:
    """Restore the original columns from a struct of ``pack_columns`` fields."""

    def decode_column(position: int, name: str) -> Column:
        word_index, byte_index = divmod(position, _VALUES_PER_WORD)
        decoded_sql = f"nullif(int(shiftright({struct_col}.word{word_index}, {8 * byte_index}) & 255), 0) - 128"
        return F.expr(
            f"coalesce({struct_col}.unpacked.{name}, {decoded_sql}) AS {name}"
        )

    return [decode_column(position, name) for position, name in enumerate(col_names)]
