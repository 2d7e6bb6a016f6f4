"""Column expressions shared by the text operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 256
_UTF32_BOM = b"\x00\x00\xfe\xff"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def quoted_col(name: str) -> Column:
    """Reference a top-level column by its exact name, even if the name contains dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, regardless of how often `body` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_fields(df: DataFrame, struct_col: Column, names: Sequence[str]) -> DataFrame:
    """Evaluate a struct once per row and append its fields as the columns `names`, replacing same-named columns."""
    retained_cols = [
        quoted_col(name) for name in df.columns if name.lower() not in names
    ]
    return df.select(*retained_cols, F.inline(F.array(struct_col)).alias(*names))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of n integers as n + 1 values: the initial 0, then each running result of `combine`.

    Appending to an array copies it, so the scan runs in blocks to keep the copies small.
    """

    def scan_block(block: Column, initial: Column) -> Column:
        def append_value(acc: Column, value: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), value))

        return F.slice(
            F.aggregate(block, F.array(initial), append_value), 2, _SCAN_BLOCK_SIZE
        )

    def scan_array(array: Column) -> Column:
        def append_block(acc: Column, block_start: Column) -> Column:
            return F.concat(
                acc,
                scan_block(
                    F.slice(array, block_start, _SCAN_BLOCK_SIZE), F.element_at(acc, -1)
                ),
            )

        block_starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.aggregate(block_starts, F.array(F.lit(0).cast("long")), append_block)

    return let(values, scan_array)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span of `text` with `replacement(span)`.

    Spans are structs with `start` and `end` code point offsets, sorted by start. A span fully covered
    by earlier spans is skipped. The text is sliced as UTF-32, which allows constant-time indexing.
    """

    def rebuild_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(
                utf32,
                (4 * start + 1).cast("int"),
                (4 * F.greatest(end - start, F.lit(0))).cast("int"),
            )
            return F.decode(F.concat(F.lit(_UTF32_BOM), chunk), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            return F.when(
                span["end"] > max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), replacement(span)),
            )

        tail = slice_text(F.element_at(max_ends, -1), F.shiftright(F.length(utf32), 2))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    max_ends_expr = prefix_scan(spans["end"], F.greatest)
    rebuilt = let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(
            max_ends_expr, lambda max_ends: rebuild_text(utf32, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)
