"""Document fingerprints for paragraph-level diffs, using only built-in Spark functions.

A fingerprint is an invertible Bloom lookup table, or IBLT (Goodrich and Mitzenmacher, 2011), of a
text's paragraph digests. Each digest hashes to one cell in each of three rows, and a cell stores a
count, the XOR of its digests and the XOR of their checksums. Subtracting two IBLTs cancels the
paragraphs common to both texts. A pure cell, which holds a single digest, can be decoded, and
peeling that digest off makes more cells pure (Eppstein, Goodrich, Uyeda and Varghese, 2011).

An IBLT is stored as a sorted array of its non-empty cells. All work is row-local, with no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

DEFAULT_WIDTH = 16

_NUM_HASHES = 3
_WIDTH_GROWTH_FACTOR = 4
_MAX_ATTEMPTS = 16
_MAX_PEELING_STEPS = 48

_CELLS_TYPE = (
    "array<struct<cell: bigint, count: int, digest: bigint, checksum: bigint>>"
)
_SIGNED_DIGESTS_TYPE = "array<struct<digest: bigint, count: int>>"


def hash_paragraphs(text: Column) -> Column:
    """Return the distinct 64-bit digests of a text's paragraphs (its non-empty lines)."""
    paragraphs = array_remove(split(coalesce(text, lit("")), r"[\r\n]+"), "")
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def build_fingerprint(digests: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Serialize an IBLT of ``digests`` to a string of at most ``3 * width`` cells."""

    def serialize_cell(cell: Column) -> Column:
        hex_sums = F.hex(cell["digest"]), F.hex(cell["checksum"])
        return concat_ws(":", cell["cell"], cell["count"], *hex_sums)

    cells = _sum_cells(_build_cell_entries(_attach_sign(digests, 1), lit(width)))
    return concat_ws(",", lit(str(width)), transform(cells, serialize_cell))


def subtract_fingerprints(old: Column, new: Column) -> Column:
    """Diff two texts using only their fingerprints, returning the same struct as ``reconcile``.

    The result is null if the widths differ, or if the number of differing paragraphs exceeds the
    IBLT's capacity, which is about twice the width.
    """
    (width, old_cells), (new_width, new_cells) = _parse_fingerprint(
        old
    ), _parse_fingerprint(new)
    decoded = _peel(_sum_cells(concat(old_cells, _negate_counts(new_cells))), width)
    old_paragraph_count = (
        aggregate(old_cells["count"], lit(0), lambda acc, x: acc + x) / _NUM_HASHES
    )
    return when(
        width == new_width,
        _let(
            decoded, lambda diff: _summarize_changes(diff, old_paragraph_count, width)
        ),
    )


def reconcile(old: Column, new: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Diff two columns of paragraph digests by subtracting their IBLTs and peeling the result.

    If peeling fails, it is retried with IBLTs four times as wide. Returns a struct of the sorted
    ``removed`` and ``added`` digests, the ``width`` that succeeded, and ``likeness``: the Jaccard
    similarity of the two paragraph sets, or 1 if both are empty.
    """

    def try_decode(state: Column, _: Column) -> Column:
        next_width = coalesce(state["width"] * _WIDTH_GROWTH_FACTOR, lit(width))
        diff_cells = _sum_cells(
            _build_cell_entries(
                concat(_attach_sign(old, 1), _attach_sign(new, -1)), next_width
            )
        )
        next_state = struct(
            next_width.alias("width"), _peel(diff_cells, next_width).alias("found")
        )
        return when(state["found"].isNull(), next_state).otherwise(state)

    initial_state = lit(None).cast(
        f"struct<width: bigint, found: {_SIGNED_DIGESTS_TYPE}>"
    )
    return aggregate(
        sequence(lit(1), lit(_MAX_ATTEMPTS)),
        initial_state,
        try_decode,
        lambda state: _summarize_changes(state["found"], size(old), state["width"]),
    )


def fingerprint_documents(docs: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add or replace ``fingerprint``, computed from each row's full ``text``.

    Texts with the same set of paragraphs have the same fingerprint, and null text is treated as
    empty. Rows are processed independently, so duplicates are preserved and empty input gives empty
    output.
    """
    return docs.withColumn(
        "fingerprint", build_fingerprint(hash_paragraphs(col("text")), width)
    )


def compare_versions(
    df: DataFrame, old_col: str, new_col: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Add or replace ``changes``, the ``reconcile`` diff of two text columns (null as empty)."""
    digest_arrays = array(hash_paragraphs(col(old_col)), hash_paragraphs(col(new_col)))
    return df.withColumn(
        "changes", _let(digest_arrays, lambda pair: reconcile(pair[0], pair[1], width))
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating it once. Spark does not ensure this in lambdas."""
    return transform(array(value), body)[0]


def _attach_sign(digests: Column, sign: int) -> Column:
    return transform(
        digests, lambda digest: struct(digest.alias("digest"), lit(sign).alias("count"))
    )


def _negate_counts(entries: Column) -> Column:
    return transform(entries, lambda entry: entry.withField("count", -entry["count"]))


def _build_cell(
    index: Column, count: Column, digest: Column, checksum: Column
) -> Column:
    return struct(
        index.alias("cell"),
        count.alias("count"),
        digest.alias("digest"),
        checksum.alias("checksum"),
    )


def _build_cell_entries(signed_digests: Column, width: Column) -> Column:
    """Expand each signed digest into one cell entry per IBLT row."""

    def build_entries(signed_digest: Column) -> Column:
        digest = signed_digest["digest"]
        cell_indices = (
            pmod(xxhash64(digest, lit(row)), width) + width * row
            for row in range(_NUM_HASHES)
        )
        return array(
            *(
                _build_cell(index, signed_digest["count"], digest, xxhash64(digest))
                for index in cell_indices
            )
        )

    return flatten(transform(signed_digests, build_entries))


def _sum_cells(entries: Column) -> Column:
    """Sort and aggregate entries by cell index, dropping cells that cancel to zero."""

    def add_entry(acc: Column, entry: Column) -> Column:
        xor_sums = (
            acc[name].bitwiseXOR(entry[name]) for name in ("digest", "checksum")
        )
        return _build_cell(acc["cell"], acc["count"] + entry["count"], *xor_sums)

    def sum_runs(sorted_entries: Column) -> Column:
        def mark_run_end(entry: Column, index: Column) -> Column:
            return when(
                ~entry["cell"].eqNullSafe(get(sorted_entries, index + 1)["cell"]),
                index + 1,
            )

        def aggregate_runs(run_ends: Column) -> Column:
            def sum_run(end: Column, run_index: Column) -> Column:
                start = coalesce(get(run_ends, run_index - 1), lit(0))
                tail_indices = sequence(start + 1, end - 1)
                total = aggregate(
                    tail_indices,
                    sorted_entries[start],
                    lambda acc, i: add_entry(acc, sorted_entries[i]),
                )
                return when(end == start + 1, sorted_entries[start]).otherwise(total)

            return transform(run_ends, sum_run)

        run_ends = F.filter(
            transform(sorted_entries, mark_run_end), lambda end: end.isNotNull()
        )
        return _let(run_ends, aggregate_runs)

    cells = _let(sort_array(entries), sum_runs)
    return F.filter(cells, lambda cell: (cell["count"] != 0) | (cell["checksum"] != 0))


def _peel(cells: Column, width: Column) -> Column:
    """Decode an IBLT into signed digests, or return null if peeling cannot empty it."""

    def is_pure(cell: Column, sign: int) -> Column:
        return (cell["count"] == sign) & (cell["checksum"] == xxhash64(cell["digest"]))

    def peel_step(state: Column, _: Column) -> Column:
        def remove_digests(digests: Column) -> Column:
            remaining = _sum_cells(
                concat(
                    state["cells"], _build_cell_entries(_negate_counts(digests), width)
                )
            )
            next_state = struct(
                remaining.alias("cells"), concat(state["found"], digests).alias("found")
            )
            return when(size(digests) > 0, next_state)

        def get_pure_digests(sign: int) -> Column:
            pure_cells = F.filter(state["cells"], lambda cell: is_pure(cell, sign))
            return _attach_sign(array_distinct(pure_cells["digest"]), sign)

        next_state = _let(
            concat(get_pure_digests(1), get_pure_digests(-1)), remove_digests
        )
        return when(size(state["cells"]) > 0, next_state).otherwise(state)

    return aggregate(
        sequence(lit(1), lit(_MAX_PEELING_STEPS)),
        struct(cells, array()).cast(
            f"struct<cells: {_CELLS_TYPE}, found: {_SIGNED_DIGESTS_TYPE}>"
        ),
        peel_step,
        lambda state: when(size(state["cells"]) == 0, state["found"]),
    )


def _summarize_changes(
    signed_digests: Column, old_paragraph_count: Column, width: Column
) -> Column:
    def filter_by_sign(sign: int) -> Column:
        return sort_array(
            F.filter(signed_digests, lambda entry: entry["count"] == sign)["digest"]
        )

    removed = filter_by_sign(1)
    added = filter_by_sign(-1)
    intersection_size = old_paragraph_count - size(removed)
    union_size = old_paragraph_count + size(added)
    changes = struct(
        removed.alias("removed"),
        added.alias("added"),
        width.alias("width"),
        when(union_size == 0, 1.0)
        .otherwise(intersection_size / union_size)
        .alias("likeness"),
    )
    return when(signed_digests.isNotNull(), changes)


def _parse_fingerprint(fingerprint: Column) -> tuple[Column, Column]:
    """Parse a serialized fingerprint into its width and cells."""

    def parse_cell(fields: Column) -> Column:
        return _build_cell(
            fields[0], fields[1], conv(fields[2], 16, -10), conv(fields[3], 16, -10)
        )

    parts = split(fingerprint, ",")
    cell_fields = transform(
        F.slice(parts, 2, size(parts)), lambda part: split(part, ":")
    )
    return parts[0].cast("long"), transform(cell_fields, parse_cell).cast(_CELLS_TYPE)
