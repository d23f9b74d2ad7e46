"""Invertible document fingerprints for finding the paragraphs that differ between versions.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of a text's
paragraph digests. Each digest is inserted into one cell in each of three rows. Subtracting one
sketch from another cancels the shared digests, and the remaining ones are decoded by peeling.
The required row width depends on the size of the difference, not on the size of the texts.

A paragraph is a non-blank line with surrounding whitespace trimmed; duplicates count once.
Sketches are sparse and store only non-empty cells. All logic is built from column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.arrays import index_range, let

SKETCH_ROWS = 3
# Cells per row in a stored fingerprint: enough to decode about 30 changed paragraphs.
DEFAULT_WIDTH = 16
# If decoding fails, multiply the width by this factor and retry until MAX_WIDTH is reached.
WIDTH_GROWTH_FACTOR = 4
MAX_WIDTH = 2**40

_PARAGRAPH_PATTERN = r"\S(?:[^\n]*\S)?"
_CHANGE_SCHEMA = "struct<removed: array<bigint>, added: array<bigint>, width: bigint, likeness: double>"


def split_paragraphs(text: Column) -> Column:
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(_PARAGRAPH_PATTERN), 0
    )


def paragraph_digests(text: Column) -> Column:
    """Return the distinct XXH64 digests of the text's paragraphs."""
    return F.array_distinct(
        F.transform(split_paragraphs(text), lambda paragraph: F.xxhash64(paragraph))
    )


def fingerprint(text: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Serialize the text's sketch as ``width/cell:count:digests:checks,...``.

    ``digests`` and ``checks`` are hex-encoded. The output length is bounded by the width,
    regardless of text length. Null and blank texts have no cells.
    """
    cells = F.transform(
        _build_sketch(paragraph_digests(text), F.lit(width)),
        lambda c: F.concat_ws(
            ":", c["cell"], c["count"], F.hex(c["digests"]), F.hex(c["checks"])
        ),
    )
    return F.concat(F.lit(f"{width}/"), F.array_join(cells, ","))


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Compute the difference between two stored fingerprints without the original texts.

    Returns a struct with the ``removed`` and ``added`` digests, the ``width`` used, and
    ``likeness``: the Jaccard index of the two paragraph sets (1 if both are empty). Returns null if
    the difference is too large for the width, the widths differ, or either fingerprint is null.
    """
    old_width, new_width = (
        F.substring_index(serialized, "/", 1).cast("long") for serialized in (old, new)
    )
    return F.when(
        old_width == new_width,
        let(
            old_width,
            lambda width: _reconcile(
                _parse_fingerprint(old), _parse_fingerprint(new), width
            ),
        ),
    )


def compare_texts(old: Column, new: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Compare texts like :func:`compare_fingerprints`, widening the sketches until they decode."""
    widths = [width]
    while widths[-1] < MAX_WIDTH:
        widths.append(widths[-1] * WIDTH_GROWTH_FACTOR)

    def decode_with_retries(digests: Column) -> Column:
        def try_width(result: Column, trial_width: Column) -> Column:
            sketches = (
                _build_sketch(digests[0], trial_width),
                _build_sketch(digests[1], trial_width),
            )
            return F.coalesce(result, _reconcile(*sketches, trial_width))

        return F.aggregate(F.lit(widths), F.lit(None).cast(_CHANGE_SCHEMA), try_width)

    return let(
        F.array(paragraph_digests(old), paragraph_digests(new)), decode_with_retries
    )


def compare_versions(
    versions: DataFrame,
    old_col: str = "old_text",
    new_col: str = "new_text",
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add ``old_fingerprint``, ``new_fingerprint`` and the ``change`` between two text columns.

    The change is decoded from the fingerprints, falling back to wider sketches of the texts only
    when decoding fails. Null texts are treated as empty, and there is no length limit. Rows are
    processed independently with no shuffle: duplicate rows get identical results and empty input
    gives empty output. Existing columns with the three output names are overwritten.
    """
    if width < 1:
        raise ValueError("a fingerprint needs at least one cell in a row")
    texts = (F.col(old_col), F.col(new_col))
    fingerprint_cols = ("old_fingerprint", "new_fingerprint")
    fingerprinted = versions.withColumns(
        {name: fingerprint(text, width) for name, text in zip(fingerprint_cols, texts)}
    )
    fingerprint_diff = compare_fingerprints(*map(F.col, fingerprint_cols))
    return fingerprinted.withColumn(
        "change",
        F.coalesce(
            fingerprint_diff, compare_texts(*texts, width * WIDTH_GROWTH_FACTOR)
        ),
    )


def _cell(index: Column, count: Column, digests: Column, checksums: Column) -> Column:
    return F.struct(
        index.alias("cell"),
        count.alias("count"),
        digests.alias("digests"),
        checksums.alias("checks"),
    )


def _checksum(digest: Column) -> Column:
    return F.xxhash64(digest)


def _cell_entries(digests: Column, count: int, width: Column) -> Column:
    """Return one cell entry per digest and sketch row, each with the given ``count``."""

    def entries_for_digest(digest: Column) -> Column:
        indices = (
            row * width + F.pmod(F.xxhash64(digest, F.lit(row)), width)
            for row in range(SKETCH_ROWS)
        )
        return F.array(
            *(
                _cell(index, F.lit(count), digest, _checksum(digest))
                for index in indices
            )
        )

    return F.flatten(F.transform(digests, entries_for_digest))


def _build_sketch(digests: Column, width: Column) -> Column:
    return _sum_by_cell(_cell_entries(digests, 1, width))


def _sum_by_cell(entries: Column) -> Column:
    """Aggregate entries by cell, dropping cells that cancel to zero."""

    def merge_entries(a: Column, b: Column) -> Column:
        digests, checksums = (
            a[name].bitwiseXOR(b[name]) for name in ("digests", "checks")
        )
        return _cell(a["cell"], a["count"] + b["count"], digests, checksums)

    def sum_groups(sorted_entries: Column, group_starts: Column) -> Column:
        def sum_group(start: Column, group_index: Column) -> Column:
            remaining = index_range(
                start + 1,
                F.coalesce(
                    F.get(group_starts, group_index + 1), F.size(sorted_entries)
                ),
            )
            return F.aggregate(
                remaining,
                sorted_entries[start],
                lambda acc, i: merge_entries(acc, sorted_entries[i]),
            )

        return F.transform(group_starts, sum_group)

    def sum_cells(sorted_entries: Column) -> Column:
        group_starts = F.filter(
            index_range(F.lit(0), F.size(sorted_entries)),
            lambda i: ~sorted_entries[i]["cell"].eqNullSafe(
                F.get(sorted_entries, i - 1)["cell"]
            ),
        )
        return let(group_starts, lambda starts: sum_groups(sorted_entries, starts))

    sums = let(F.sort_array(entries), sum_cells)
    return F.filter(
        sums, lambda c: (c["count"] != 0) | (c["digests"] != 0) | (c["checks"] != 0)
    )


def _peel(difference: Column, width: Column) -> Column:
    """Peel pure (single-digest) cells until none are left; undecoded ``cells`` may remain."""

    def make_state(
        cells: Column, removed: Column, added: Column, stuck: Column
    ) -> Column:
        fields = {"cells": cells, "removed": removed, "added": added, "stuck": stuck}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def find_pure_digests(cells: Column, count: int) -> Column:
        pure_cells = F.filter(
            cells,
            lambda c: (c["count"] == count) & (c["checks"] == _checksum(c["digests"])),
        )
        return F.array_distinct(pure_cells["digests"])

    def peel_digests(state: Column, removed: Column, added: Column) -> Column:
        inverse_entries = (
            _cell_entries(removed, -1, width),
            _cell_entries(added, 1, width),
        )
        return make_state(
            _sum_by_cell(F.concat(state["cells"], *inverse_entries)),
            F.concat(state["removed"], removed),
            F.concat(state["added"], added),
            F.size(removed) + F.size(added) == 0,
        )

    def peel_once(state: Column, _: Column) -> Column:
        pure_digests = F.array(
            find_pure_digests(state["cells"], 1), find_pure_digests(state["cells"], -1)
        )
        next_state = let(
            pure_digests, lambda digests: peel_digests(state, digests[0], digests[1])
        )
        return F.when(state["stuck"] | (F.size(state["cells"]) == 0), state).otherwise(
            next_state
        )

    # Each successful iteration permanently empties a cell, so one iteration per cell is enough.
    empty_digests = F.array().cast("array<bigint>")
    return let(
        difference,
        lambda cells: F.aggregate(
            cells,
            make_state(cells, empty_digests, empty_digests, F.lit(False)),
            peel_once,
        ),
    )


def _reconcile(old: Column, new: Column, width: Column) -> Column:
    """Return the difference between two sketches, or null if it cannot be fully decoded."""

    def build_change(old_cells: Column, peeled: Column) -> Column:
        old_size = (
            F.aggregate(old_cells, F.lit(0), lambda acc, c: acc + c["count"])
            / SKETCH_ROWS
        )
        intersection_size = old_size - F.size(peeled["removed"])
        union_size = old_size + F.size(peeled["added"])
        jaccard = F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))
        fields = (
            F.sort_array(peeled["removed"]),
            F.sort_array(peeled["added"]),
            width,
            jaccard,
        )
        return F.when(
            F.size(peeled["cells"]) == 0, F.struct(*fields).cast(_CHANGE_SCHEMA)
        )

    def subtract_and_decode(old_cells: Column) -> Column:
        negated_new = F.transform(
            new, lambda c: _cell(c["cell"], -c["count"], c["digests"], c["checks"])
        )
        peeled = _peel(_sum_by_cell(F.concat(old_cells, negated_new)), width)
        return let(peeled, lambda state: build_change(old_cells, state))

    return let(old, subtract_and_decode)


def _parse_fingerprint(serialized: Column) -> Column:
    def parse_cell(fields: Column) -> Column:
        digests, checksums = (F.conv(fields[i], 16, -10).cast("long") for i in (2, 3))
        return _cell(fields[0].cast("long"), fields[1].cast("int"), digests, checksums)

    cells = F.array_remove(F.split(F.substring_index(serialized, "/", -1), ","), "")
    return F.transform(cells, lambda cell: let(F.split(cell, ":"), parse_cell))
