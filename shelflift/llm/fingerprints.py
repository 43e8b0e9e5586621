"""Document fingerprints for paragraph-level change detection, in pure Spark SQL.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011). Each paragraph
digest is inserted into one cell in each of three rows. A cell stores a count, the XOR of its
digests and the XOR of their checksums. Subtracting two sketches cancels the shared paragraphs. The
difference is decoded by peeling: a digest is recovered from a pure cell (one holding a single
digest) and removed, which exposes more pure cells, until the sketch is empty.

A paragraph is a trimmed, non-blank line. A text is treated as a set of paragraphs, so order and
duplicates are ignored. Sketches store only non-empty cells. All computation is local to a DataFrame
row, so no shuffle is required.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflift.llm.corpus import evaluate_once, unique_column_name, valid_utf8_text

SKETCH_DEPTH = 3
DEFAULT_SKETCH_WIDTH = 16
# Width multiplier per retry. The last retry has far more cells than a text has paragraphs.
WIDTH_GROWTH_FACTOR = 4
MAX_RETRIES = 20
# Peeling that needs more passes than this is close to failing, and is retried with a wider sketch.
PEELING_PASSES = 24

_WHITE_SPACE = " \t\r\x0b\x0c"
_EMPTY_DIGESTS_SQL = "CAST(array() AS array<struct<digest: bigint, count: int>>)"


def fingerprint_documents(
    docs: DataFrame, width: int = DEFAULT_SKETCH_WIDTH
) -> DataFrame:
    """Add ``fingerprint``, a sketch of at most ``3 * width`` cells serialized as a string.

    Identical texts have identical fingerprints. Null, empty and blank texts get the empty sketch.
    """
    cells = _sum_by_cell(
        _to_cell_entries(_hash_paragraphs(valid_utf8_text()), F.lit(width))
    )
    return docs.withColumn("fingerprint", _serialize_fingerprint(cells, width))


def compare_fingerprints(pairs: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Add ``removed``, ``added`` and ``likeness`` using only two stored fingerprint columns.

    See ``compare_versions`` for their definitions. They are null if either fingerprint is null, the
    widths differ, or the number of differing paragraphs exceeds capacity (about twice the width).
    """
    temp_col = unique_column_name(pairs, "work")
    same_width = F.substring_index(old_col, "/", 1) == F.substring_index(
        new_col, "/", 1
    )
    difference = _subtract_sketches(
        _parse_cells(F.col(old_col)), _parse_cells(F.col(new_col))
    )
    entry_count = F.aggregate(
        _parse_cells(F.col(old_col)), F.lit(0), lambda acc, cell: acc + cell["count"]
    )
    peeled_df = pairs.withColumn(temp_col, difference).withColumn(
        temp_col, _peel(F.col(temp_col), _parse_width(old_col))
    )
    is_complete = same_width & (F.size(F.col(temp_col)["cells"]) == 0)
    metrics = _diff_metrics(F.col(temp_col)["found"], entry_count / SKETCH_DEPTH)
    output_cols = {name: F.when(is_complete, value) for name, value in metrics.items()}
    return peeled_df.withColumns(output_cols).drop(temp_col)


def compare_versions(
    pairs: DataFrame,
    old_col: str,
    new_col: str,
    output_col: str = "comparison",
    width: int = DEFAULT_SKETCH_WIDTH,
) -> DataFrame:
    """Compare two text columns by fingerprint and add the result as a struct column.

    The struct contains ``old_fingerprint``, ``new_fingerprint``, ``removed`` and ``added`` (sorted
    digests of the paragraphs present on only one side), ``likeness`` (Jaccard similarity of the
    paragraph sets) and the ``width`` at which peeling succeeded. If peeling fails, it is retried
    with wider sketches of both texts. Two texts with no paragraphs have a ``likeness`` of 1.

    A paragraph's digest is the ``xxhash64`` of its text.
    """
    state = F.col(output_col)

    def retry(attempt: Column, retry_width: Column) -> Column:
        difference = _subtract_sketches(
            _to_cell_entries(state["old"], retry_width),
            _to_cell_entries(state["new"], retry_width),
        )
        return F.when(F.size(attempt["cells"]) == 0, attempt).otherwise(
            _peel(difference, retry_width)
        )

    def with_digests(**fields: Column) -> Column:
        return _named_struct(old=state["old"], new=state["new"], **fields)

    retry_widths = F.array(
        *[
            F.lit(width * WIDTH_GROWTH_FACTOR**n).cast("long")
            for n in range(1, MAX_RETRIES + 1)
        ]
    )
    first_attempt = _peel(
        _subtract_sketches(state["old_cells"], state["new_cells"]), F.lit(width)
    )
    steps = (
        _named_struct(
            old=_hash_paragraphs(valid_utf8_text(old_col)),
            new=_hash_paragraphs(valid_utf8_text(new_col)),
        ),
        with_digests(
            old_cells=_sum_by_cell(_to_cell_entries(state["old"], F.lit(width))),
            new_cells=_sum_by_cell(_to_cell_entries(state["new"], F.lit(width))),
        ),
        evaluate_once(
            F.aggregate(retry_widths, first_attempt, retry),
            lambda peeled: _named_struct(
                old_fingerprint=_serialize_fingerprint(state["old_cells"], width),
                new_fingerprint=_serialize_fingerprint(state["new_cells"], width),
                **_diff_metrics(peeled["found"], F.size(state["old"])),
                width=peeled["width"],
            ),
        ),
    )
    for step in steps:
        pairs = pairs.withColumn(output_col, step)
    return pairs


def _named_struct(**fields: Column) -> Column:
    return F.named_struct(
        *[arg for name, value in fields.items() for arg in (F.lit(name), value)]
    )


def _hash_paragraphs(text: Column) -> Column:
    """Return a digest with a count of 1 for each distinct paragraph in the text."""
    lines = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_WHITE_SPACE))
    )
    digests = F.array_distinct(
        F.transform(F.array_remove(lines, ""), lambda line: F.xxhash64(line))
    )
    return F.transform(
        digests, lambda digest: _named_struct(digest=digest, count=F.lit(1))
    )


def _to_cell_entries(items: Column, width: Column) -> Column:
    """Map each digest to one cell entry per sketch row."""

    def build_entry(item: Column, row: int) -> Column:
        digest = item["digest"]
        cell = F.pmod(F.xxhash64(digest, F.lit(row)), width) * SKETCH_DEPTH + row
        return _named_struct(
            cell=cell, count=item["count"], digest=digest, check=F.xxhash64(digest)
        )

    return F.flatten(
        F.transform(
            items,
            lambda item: F.array(*[build_entry(item, i) for i in range(SKETCH_DEPTH)]),
        )
    )


def _sum_by_cell(entries: Column) -> Column:
    """Sort and aggregate entries by cell, dropping cells that cancel out."""

    def add(acc: Column, entry: Column) -> Column:
        return _named_struct(
            cell=acc["cell"],
            count=acc["count"] + entry["count"],
            digest=acc["digest"].bitwiseXOR(entry["digest"]),
            check=acc["check"].bitwiseXOR(entry["check"]),
        )

    def sum_groups(sorted_entries: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return ~F.get(sorted_entries, i)["cell"].eqNullSafe(
                F.get(sorted_entries, i - 1)["cell"]
            )

        def sum_range(start: Column, end: Column) -> Column:
            return F.aggregate(
                F.slice(sorted_entries, start + 2, end - start - 1),
                sorted_entries[start],
                add,
            )

        return evaluate_once(
            F.filter(F.sequence(F.lit(0), F.size(sorted_entries)), is_boundary),
            lambda bounds: F.transform(
                F.slice(bounds, 2, F.size(bounds)),
                lambda end, i: sum_range(bounds[i], end),
            ),
        )

    cells = evaluate_once(F.sort_array(entries), sum_groups)
    return F.filter(cells, lambda cell: (cell["check"] != 0) | (cell["count"] != 0))


def _subtract_sketches(left: Column, right: Column) -> Column:
    def negate(entry: Column) -> Column:
        return _named_struct(
            cell=entry["cell"],
            count=-entry["count"],
            digest=entry["digest"],
            check=entry["check"],
        )

    return _sum_by_cell(F.concat(left, F.transform(right, negate)))


def _peel(difference: Column, width: Column) -> Column:
    """Decode a sketch difference into recovered digests (``found``) and any undecoded ``cells``."""

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (
            cell["check"] == F.xxhash64(cell["digest"])
        )

    def remove_digests(state: Column, pure_items: Column) -> Column:
        # Deduplicate, since the same digest can appear in several pure cells at once.
        recovered = F.filter(
            pure_items, lambda item, i: ~F.get(pure_items, i - 1).eqNullSafe(item)
        )
        return _named_struct(
            cells=_subtract_sketches(
                state["cells"], _to_cell_entries(recovered, width)
            ),
            found=F.concat(state["found"], recovered),
            width=state["width"],
        )

    def peel_once(state: Column, _: Column) -> Column:
        pure_items = F.transform(
            F.filter(state["cells"], is_pure),
            lambda cell: _named_struct(digest=cell["digest"], count=cell["count"]),
        )
        peeled = evaluate_once(
            F.sort_array(pure_items), lambda items: remove_digests(state, items)
        )
        return F.when(F.exists(state["cells"], is_pure), peeled).otherwise(state)

    initial_state = _named_struct(
        cells=difference, found=F.expr(_EMPTY_DIGESTS_SQL), width=width.cast("long")
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(PEELING_PASSES)), initial_state, peel_once
    )


def _diff_metrics(recovered: Column, old_size: Column) -> dict[str, Column]:
    removed = F.sort_array(
        F.filter(recovered, lambda item: item["count"] > 0)["digest"]
    )
    added = F.sort_array(F.filter(recovered, lambda item: item["count"] < 0)["digest"])
    jaccard = F.try_divide(old_size - F.size(removed), old_size + F.size(added))
    return {
        "removed": removed,
        "added": added,
        "likeness": F.coalesce(jaccard, F.lit(1.0)),
    }


def _serialize_fingerprint(cells: Column, width: int) -> Column:
    """Serialize as ``width/cell:count:digest:check,...``, with the digest and checksum in hex."""

    def serialize_cell(cell: Column) -> Column:
        decimal_fields = [cell[name].cast("string") for name in ("cell", "count")]
        return F.concat_ws(
            ":", *decimal_fields, F.hex(cell["digest"]), F.hex(cell["check"])
        )

    return F.concat(
        F.lit(f"{width}/"), F.array_join(F.transform(cells, serialize_cell), ",")
    )


def _parse_width(fingerprint_col: str) -> Column:
    return F.substring_index(fingerprint_col, "/", 1).try_cast("long")


def _parse_cells(fingerprint: Column) -> Column:
    def parse_cell(text: Column) -> Column:
        parts = F.split(text, ":")
        return _named_struct(
            cell=parts[0].cast("long"),
            count=parts[1].cast("int"),
            digest=F.conv(parts[2], 16, -10).cast("long"),
            check=F.conv(parts[3], 16, -10).cast("long"),
        )

    return F.transform(
        F.regexp_extract_all(fingerprint, F.lit(r"\d+:\d+:\w+:\w+"), 0), parse_cell
    )
