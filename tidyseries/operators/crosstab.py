"""Reshaping wide crosstab exports, delivered as raw CSV lines, into tidy counts.

Input is a line table ``(file_id, line_no, line)``: one row per physical line
of each export file.  Lines that are empty or hold only spaces are not
records; the remaining lines of a file are its records, numbered from 0 in
``line_no`` order.  Records 0, 2 and 3 carry the area, year and month label
of every value column, record 1 is a free-text title, and records 4 onward
are data: cell 0 is the sex, cell 1 the age group, and cell ``pos`` (for
``2 <= pos < width``) the count of column ``pos``.  The width of a file is the
number of cells of its record 0.

Design notes for large inputs:

* Cells stay in one ``array<string>`` column, so a 15,000-column export does
  not become a 15,000-column schema.
* Header records are found with ``row_number() <= 4`` per file, which Spark
  executes as a per-task group limit before the shuffle: only four lines per
  file and task move, whatever the size of a file.
* Record numbers (for outputs that carry ``record_idx``) follow from the line
  number and a small table of what to skip in each block of lines, so that
  the text need not be sorted.
* Layouts store each distinct label once and refer to it by number, so they
  stay small next to the text of the records.
* Data records meet their file layout through an equi-join on the file and the
  block of line numbers.  Layouts are stored first, so Spark knows their size: it
  broadcasts small ones, and the text stays where it was read; otherwise it sorts
  and spills, and a file of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyseries.functions.csv import csv_cell, split_csv_record
from tidyseries.functions.numbers import DECIMAL_PATTERN, parse_count, parse_counts_in
from tidyseries.functions.text import clean_key, is_blank_line, strip_unicode
from tidyseries.session import materialize

HEADER_RECORDS = 4          # records 0..3 are headers
AREA_RECORD, TITLE_RECORD, YEAR_RECORD, MONTH_RECORD = 0, 1, 2, 3
FIRST_VALUE_POS = 2         # cells 0 and 1 are the row keys
DEFAULT_BLOCK_LINES = 4096  # lines per numbering block
YEAR_LABEL_PATTERN = r"\A[+-]?[0-9]+\z"
SUBTOTAL_LABEL = "Total"

ROLE_BY_RECORD = {AREA_RECORD: "area", TITLE_RECORD: "title", YEAR_RECORD: "year", MONTH_RECORD: "month"}


# ---------------------------------------------------------------------------
# Records and their numbering
# ---------------------------------------------------------------------------

def records(lines: DataFrame) -> DataFrame:
    """The lines that are records (not empty, not only spaces)."""
    return lines.where(~is_blank_line("line"))


def _block(line_no: str, block_lines: int) -> Column:
    return F.floor(F.col(line_no) / F.lit(block_lines)).cast("int")


def record_blocks(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """How line numbers become record numbers: ``(file_id, _block, _shift, _skipped)``, stored.

    One row per file and block of ``block_lines`` line numbers that holds
    records.  ``_skipped`` lists the line numbers between them that hold none;
    ``_shift`` is what to add to a line number for all blocks before.
    """
    block = F.col("_block")
    found = (records(lines).groupBy("file_id", _block("line_no", block_lines).alias("_block"))
             .agg(F.collect_set("line_no").alias("_at")))
    earlier = Window.partitionBy("file_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    first = (block * block_lines).cast("int")
    return materialize(found.select(
        "file_id", "_block",
        (F.coalesce(F.sum(F.size("_at")).over(earlier), F.lit(0)) - first).cast("int").alias("_shift"),
        F.array_except(F.sequence(first, F.array_max("_at")), "_at").alias("_skipped")), "record-blocks")


def _record_idx() -> Column:
    """The record number of a record that has met its block."""
    before = F.filter("_skipped", lambda skipped: skipped < F.col("line_no"))
    return F.col("line_no") + F.col("_shift") - F.size(before)


def number_records(lines: DataFrame, *values: Column, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """``(file_id, line_no, record_idx, ...)`` of every line; blank lines have no ``record_idx``.

    ``values`` are computed from ``line`` before lines meet their blocks, so
    that the text itself goes no further.
    """
    src = lines.select("file_id", "line_no", is_blank_line("line").alias("_blank"), _block("line_no", block_lines).alias("_block"), *values)
    return (src.join(record_blocks(lines, block_lines), ["file_id", "_block"], "left")
            .withColumn("record_idx", F.when(~F.col("_blank"), _record_idx()))
            .select("file_id", "line_no", "record_idx", *src.columns[4:]))


def numbered_records(lines: DataFrame, *values: Column, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Records only, with ``record_idx``."""
    return number_records(lines, *values, block_lines=block_lines).where(F.col("record_idx").isNotNull())


def leading_records(lines: DataFrame, n: int) -> DataFrame:
    """The first ``n`` records of each file, with ``record_idx`` 0..n-1.

    ``row_number() <= n`` is planned as a group limit applied in every task
    before the shuffle, so at most ``n`` lines per file and task are moved.
    """
    w = Window.partitionBy("file_id").orderBy("line_no")
    return (records(lines)
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= n)
            .select("file_id", "line_no", "line", (F.col("_rn") - 1).cast("int").alias("record_idx")))


def row_ordinal(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Every line with its record number (NULL for lines that are not records)."""
    return number_records(lines, block_lines=block_lines).select("file_id", "line_no", "record_idx")


def crosstab_records(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Every record as positional text cells, headers included; no padding or cutting."""
    return numbered_records(lines, F.col("line"), block_lines=block_lines).select(
        "file_id", "record_idx", split_csv_record("line").alias("cells"))


def split_header_body(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Every record with its role (area, title, year, month or body) and cell count."""
    role = F.lit("body")
    for idx, name in sorted(ROLE_BY_RECORD.items(), reverse=True):
        role = F.when(F.col("record_idx") == idx, F.lit(name)).otherwise(role)
    n_cells = F.size(split_csv_record("line")).cast("int").alias("n_cells")
    return numbered_records(lines, n_cells, block_lines=block_lines).select("file_id", "record_idx", role.alias("role"), "n_cells")


def head_preview(lines: DataFrame, n_records: int = 15, n_cells: int = 12) -> DataFrame:
    """The first ``n_records`` records of each file and their first ``n_cells`` cells as text."""
    first = padded_slice(split_csv_record("line"), 0, F.lit(n_cells))
    return leading_records(lines, n_records).select("file_id", "record_idx", first.alias("cells"))


# ---------------------------------------------------------------------------
# File layouts: the header dimension of every file
# ---------------------------------------------------------------------------

def padded_slice(cells: Column, start: int, length: Column) -> Column:
    """Cells ``start .. start+length-1`` (0-based), missing cells as ``""``.

    Array slicing keeps every per-cell expression free of references to the
    whole array, so the split is computed once per record rather than once
    per cell.
    """
    n = F.greatest(length, F.lit(0))
    padding = F.array_repeat(F.lit(""), n + F.lit(start))
    return F.slice(F.concat(cells, padding), F.lit(start + 1), n)


def value_texts(cells: Column, width: Column) -> Column:
    """The value cells of a record, positions ``2 .. width-1``, padded or cut to the width."""
    return padded_slice(cells, FIRST_VALUE_POS, width - FIRST_VALUE_POS)


def last_header_line_no(lines: DataFrame) -> int | None:
    """The largest line number of a header record in any file; no text is shuffled to find it."""
    return leading_records(lines, HEADER_RECORDS).agg(F.max("line_no")).first()[0]


def file_layouts(lines: DataFrame, header_end: int | None = None) -> DataFrame:
    """One row per file that has records: its header records and column labels.

    Columns: ``file_id``, ``header_records`` (records found among 0..3),
    ``last_header_line`` (line_no of the last of them), ``last_line`` (the
    file's largest line_no) and ``width`` (cells of record 0).  ``areas``,
    ``years`` and ``months`` hold the file's distinct stripped labels;
    ``area_at``, ``year_at`` and ``month_at`` give, for every position
    ``2 <= pos < width``, the number of its label in them, from 1, or 0 for a
    blank one.  ``complete`` flags the columns without a blank label, and
    ``year_numbers`` holds the ``int`` year of each label in ``years``, or NULL.

    With ``header_end``, the :func:`last_header_line_no`, the text of later lines
    is left where it is read, even if ``lines`` are repartitioned.
    """
    first = lines if header_end is None else lines.where(F.col("line_no").isNull() | (F.col("line_no") <= header_end))
    head = leading_records(first, HEADER_RECORDS)

    def line_of(idx: int) -> Column:
        return F.max(F.when(F.col("record_idx") == idx, F.col("line")))

    per_file = head.groupBy("file_id").agg(
        F.count(F.lit(1)).cast("int").alias("header_records"),
        F.max("line_no").alias("last_header_line"),
        line_of(AREA_RECORD).alias("_area"),
        line_of(YEAR_RECORD).alias("_year"),
        line_of(MONTH_RECORD).alias("_month"),
    ).join(lines.groupBy("file_id").agg(F.max("line_no").alias("last_line")), "file_id")
    fixed = ["file_id", "header_records", "last_header_line", "last_line", "width"]
    kinds = ("area", "year", "month")
    per_file = per_file.withColumn("width", F.size(split_csv_record("_area")).cast("int"))
    labels = per_file.select(*fixed, *[
        F.transform(value_texts(split_csv_record(f"_{k}"), F.col("width")), strip_unicode).alias(f"_{k}")
        for k in kinds])
    labels = labels.select("*", *[F.array_remove(F.array_distinct(f"_{k}"), "").alias(f"{k}s") for k in kinds])
    numbered = labels.select(*fixed, *[f"{k}s" for k in kinds], *[_numbers_in(f"{k}s", f"_{k}").alias(f"{k}_at")
                                                                  for k in kinds])
    complete = F.transform(F.arrays_zip("area_at", "year_at", "month_at"),
                           lambda c: (c["area_at"] > 0) & (c["year_at"] > 0) & (c["month_at"] > 0))
    return numbered.withColumns({"complete": complete, "year_numbers": F.transform("years", year_from_label)})


def _numbers_in(distinct: str, labels: str) -> Column:
    """The number of each label among the distinct ones, from 1; 0 for blank labels."""
    # Using the distinct labels twice keeps them a column of their own; the
    # optimizer would otherwise compute them again for every cell.
    return F.when(F.size(distinct) == 0, F.transform(labels, lambda _: F.lit(0))).otherwise(
        F.transform(labels, lambda label: F.array_position(distinct, label).cast("int")))


def complete_layouts(lines: DataFrame, header_end: int | None = None) -> DataFrame:
    """Layouts of files that have all four header records."""
    return file_layouts(lines, header_end).where(F.col("header_records") == HEADER_RECORDS)


def stored_layouts(lines: DataFrame, header_end: int | None = None) -> DataFrame:
    """Complete layouts in a stored table, whose size tells Spark whether to broadcast them."""
    return materialize(complete_layouts(lines, header_end), "layouts")


LABEL_ARRAYS = ("areas", "years", "months", "area_at", "year_at", "month_at")
LAYOUT_ARRAYS = (*LABEL_ARRAYS, "year_numbers", "complete")


def _column_labels(index: str) -> list[Column]:
    """Position and labels of the column with that index, from the layout arrays beside it."""
    def label(kind: str) -> Column:
        return F.coalesce(F.get(F.col(f"{kind}s"), F.get(F.col(f"{kind}_at"), F.col(index)) - 1), F.lit(""))
    return [(F.col(index) + FIRST_VALUE_POS).cast("int").alias("pos"), label("area").alias("area"),
            label("year").alias("year_label"), label("month").alias("month")]


def _column_year(index: str) -> Column:
    """The ``int`` year of the column with that index, from the layout arrays beside it."""
    return F.get(F.col("year_numbers"), F.get(F.col("year_at"), F.col(index)) - 1).alias("year")


def layout_columns(layouts: DataFrame, complete_only: bool = True) -> DataFrame:
    """One row per file and value column: ``(file_id, pos, area, year_label, month)``."""
    # The outer form spares the filter for empty arrays that Spark puts before
    # a plain explode, which would compute the whole array once more.
    each = layouts.select("file_id", *LABEL_ARRAYS, F.posexplode_outer("complete").alias("_i", "_complete"))
    each = each.where("_complete" if complete_only else "_i IS NOT NULL")
    return each.select("file_id", *_column_labels("_i"))


def header_dimension(lines: DataFrame) -> DataFrame:
    """One row per file and value column with its stripped area, year and month labels."""
    return layout_columns(complete_layouts(lines), complete_only=False)


def drop_incomplete_headers(lines: DataFrame) -> DataFrame:
    """Value columns whose area, year and month labels are all non-empty."""
    return layout_columns(complete_layouts(lines))


# ---------------------------------------------------------------------------
# Data records and value cells
# ---------------------------------------------------------------------------

def data_records(lines: DataFrame, layouts: DataFrame | None = None, *extra: str, numbered: bool = False,
                 block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Data records (record 4 onward) of complete files, joined with their layout.

    Columns: ``file_id``, ``line_no``, ``record_idx`` (only when
    ``numbered``), ``sex_cell`` and ``age_cell`` (raw cells 0 and 1, ``""``
    when missing), ``values`` (raw value cells, positions 2 to
    ``width - 1``) and the arrays of the layout, with its columns ``extra``.  ``layouts``
    should be a stored table; without them they are stored here.
    """
    lay = stored_layouts(lines) if layouts is None else layouts
    # A layout meets its file's records once per block of lines, so that no task gets a whole large file.
    lay = lay.select("file_id", "last_header_line", "width", *extra, *LAYOUT_ARRAYS,
                     F.explode_outer(F.sequence(F.lit(0), _block("last_line", block_lines))).alias("_block"))
    src = records(lines).select("file_id", "line_no", "line", _block("line_no", block_lines).alias("_block"),
                                csv_cell("line", 0).alias("sex_cell"), csv_cell("line", 1).alias("age_cell"))
    joined = src.join(lay, ["file_id", "_block"]).where(F.col("line_no") > F.col("last_header_line"))
    keep = [F.col("file_id"), F.col("line_no")]
    if numbered:
        joined = joined.join(record_blocks(lines, block_lines), ["file_id", "_block"])
        keep.append(_record_idx().alias("record_idx"))
    return joined.select(
        *keep, "sex_cell", "age_cell",
        value_texts(split_csv_record("line"), F.col("width")).alias("values"), *extra, *LAYOUT_ARRAYS)


def _counted(data: DataFrame) -> DataFrame:
    """Data records with the parsed ``counts`` of their value cells."""
    # A column of its own: inside the explode, the layout would be copied for every cell.
    return data.withColumn("counts", parse_counts_in("values"))


def unpivot_cells(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """One row per data record and value position, with the raw key cells and value text."""
    d = data_records(lines, numbered=True, block_lines=block_lines)
    cells = d.select("file_id", "record_idx", "sex_cell", "age_cell",
                     F.posexplode_outer("values").alias("_i", "value")).where("_i IS NOT NULL")
    return cells.select("file_id", "record_idx", (F.col("_i") + FIRST_VALUE_POS).cast("int").alias("pos"),
                        "sex_cell", "age_cell", "value")


def _complete_cells(data: DataFrame, values: str, name: str, *extra: str) -> DataFrame:
    """One row per element of ``values`` in a complete column, beside its index ``_i`` and the layout."""
    cells = data.select(*extra, *LAYOUT_ARRAYS, F.posexplode_outer(values).alias("_i", name))
    # Without the default, Spark would first test the flags for NULL, next to the header lines they come from.
    return cells.where(F.coalesce(F.get(F.col("complete"), F.col("_i")), F.lit(False)))


def labelled_cells(data: DataFrame, *extra: str) -> DataFrame:
    """One row per value cell of ``data`` in a complete column, with the column's labels.

    ``posexplode`` over the value array is code-generated; each cell then
    looks its labels up by index in the arrays of the file's layout.
    """
    return _complete_cells(data, "values", "value", *extra).select(*extra, *_column_labels("_i"), "value")


def attach_headers(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Value cells of data records with the labels of their column; incomplete columns dropped."""
    d = data_records(lines, numbered=True, block_lines=block_lines)
    return labelled_cells(d, "file_id", "record_idx")


def keyed_records(data: DataFrame) -> DataFrame:
    """Adds cleaned ``sex`` and ``age_group`` keys (stripped, year spelling repaired)."""
    return (data.withColumn("sex", clean_key("sex_cell"))
                .withColumn("age_group", clean_key("age_cell")))


def _has_keys() -> Column:
    return (F.col("sex") != "") & (F.col("age_group") != "")


def drop_blank_keys(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Data records whose cleaned sex and age-group keys are both non-empty."""
    keys = keyed_records(numbered_records(lines, csv_cell("line", 0).alias("sex_cell"), csv_cell("line", 1).alias("age_cell"),
                                          block_lines=block_lines))
    return keys.where((F.col("record_idx") >= HEADER_RECORDS) & _has_keys()).select("file_id", "record_idx", "sex", "age_group")


def value_cell_texts(lines: DataFrame) -> DataFrame:
    """Raw text of every value cell (positions 2..width-1 of data records), one row each."""
    return data_records(lines).select(F.explode("values").alias("value"))


def parse_counts(lines: DataFrame) -> DataFrame:
    """Each distinct value-cell text with its parsed count and how many cells hold it."""
    return (value_cell_texts(lines)
            .groupBy("value").agg(F.count(F.lit(1)).alias("cells"))
            .select("value", parse_count("value").alias("count"), "cells"))


def keep_positive(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Value cells whose parsed count is above zero, with no header or key filtering."""
    d = _counted(data_records(lines, numbered=True, block_lines=block_lines))
    return (d.select("file_id", "record_idx", F.posexplode_outer("counts").alias("_i", "count"))
            .where(F.col("count") > 0)
            .select("file_id", "record_idx", (F.col("_i") + FIRST_VALUE_POS).cast("int").alias("pos"), "count"))


def label_cell_texts(lines: DataFrame) -> DataFrame:
    """Raw text of every label cell: header labels at value positions and row keys of data records."""
    head = leading_records(lines, HEADER_RECORDS)
    layouts = stored_layouts(lines)
    lay = layouts.select("file_id", "width")
    hdr = (head.where(F.col("record_idx").isin(AREA_RECORD, YEAR_RECORD, MONTH_RECORD))
           .join(lay, "file_id")
           .select(value_texts(split_csv_record("line"), F.col("width")).alias("labels")))
    hdr_vals = hdr.select(F.explode("labels").alias("raw"))
    keys = data_records(lines, layouts).select(F.explode(F.array("sex_cell", "age_cell")).alias("raw"))
    return hdr_vals.unionByName(keys)


def normalize_labels(lines: DataFrame) -> DataFrame:
    """Each distinct raw label text, its stripped form and the number of label cells holding it."""
    return (label_cell_texts(lines)
            .groupBy("raw").agg(F.count(F.lit(1)).alias("cells"))
            .select("raw", strip_unicode("raw").alias("cleaned"), "cells"))


def repair_encoding(lines: DataFrame) -> DataFrame:
    """Each distinct stripped sex or age-group label with its repaired spelling."""
    d = data_records(lines)
    labels = d.select(F.explode(F.array(strip_unicode("sex_cell"), strip_unicode("age_cell"))).alias("label"))
    return (labels.where(F.col("label") != "").distinct()
            .select("label", clean_key("label").alias("repaired")))


# ---------------------------------------------------------------------------
# The reshape
# ---------------------------------------------------------------------------

def is_year(label: str) -> Column:
    """True for an optional sign and digits, whether or not they fit an ``int``."""
    return F.col(label).rlike(YEAR_LABEL_PATTERN)


def year_from_label(label: Column | str) -> Column:
    """Year label to ``int`` when it is an optional sign and digits; else NULL."""
    label = F.col(label) if isinstance(label, str) else label
    return F.when(label.rlike(YEAR_LABEL_PATTERN), label.try_cast("int"))


def kept_records(data: DataFrame) -> DataFrame:
    """Records with non-empty ``sex`` and ``age_group`` keys, and the parsed ``counts`` of their value cells."""
    return _counted(keyed_records(data).where(_has_keys()))


def record_cells(kept: DataFrame, *extra: str) -> DataFrame:
    """Cells of :func:`kept_records` at kept columns, with labels, ``int`` year and parsed count."""
    keys = ("file_id", *extra, "sex", "age_group")
    return _complete_cells(kept, "counts", "deaths", *keys).select(*keys, *_column_labels("_i"), _column_year("_i"), "deaths")


def kept_cells(data: DataFrame, *extra: str) -> DataFrame:
    """Cells of kept records (non-empty keys) at kept columns, with labels, ``int`` year and parsed count."""
    return record_cells(kept_records(data), *extra)


def tidy_rows(lines: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Positive counts of the reshape, still carrying ``file_id`` and ``year_label``."""
    return (kept_cells(data_records(lines, layouts))
            .where(F.col("deaths") > 0)
            .select("file_id", "sex", "age_group", "area", "year_label", "year", "month", "deaths"))


TIDY_COLUMNS = ("sex", "age_group", "area", "year", "month", "deaths")


def tidy_counts(lines: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """The reshape result ``(sex, age_group, area, year int, month, deaths bigint)``, unvalidated."""
    t = tidy_rows(lines, layouts)
    return t.select("sex", "age_group", "area", F.col("year").cast("int").alias("year"),
                    "month", F.col("deaths").cast("bigint").alias("deaths"))


def bad_year_columns(layouts: DataFrame) -> DataFrame:
    """Kept columns whose year label is not an integer: ``(file_id, pos, year_label)``."""
    return (layout_columns(layouts).where(year_from_label("year_label").isNull())
            .select("file_id", "pos", "year_label"))


def parse_year_labels(lines: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Every kept column of complete files with its year label parsed: ``(file_id, pos, year_label, year)``.

    ``year`` is NULL where the label is not an optional sign and digits that
    fit an ``int``; the reshape plan refuses to publish while any such column
    exists (see :func:`bad_year_columns`).
    """
    lay = complete_layouts(lines) if layouts is None else layouts
    return layout_columns(lay).select("file_id", "pos", "year_label", year_from_label("year_label").alias("year"))


def counts_in_bad_years(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Positive counts of kept records in columns whose label gives no ``int`` year, with their labels.

    Only cells of such columns are parsed, and only files that have one are read apart.
    """
    no_year = F.transform("year_at", lambda at, i: F.get(F.col("complete"), i) & F.get(F.col("year_numbers"), at - 1).isNull())
    affected = layouts.withColumn("complete", no_year).where(F.array_contains("complete", True))
    others_blank = F.transform("values", lambda value, i: F.when(F.get(F.col("complete"), i), value).otherwise(""))
    return kept_cells(data_records(lines, affected).withColumn("values", others_blank)).where("deaths > 0")


def _emitted_below(bad: DataFrame, lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """The kept columns ``bad (file_id, pos, year_label)`` and how many counts the reshape emits below them."""
    emitted = (counts_in_bad_years(lines, layouts)
               .join(bad.select("file_id", "pos"), ["file_id", "pos"], "left_semi")
               .groupBy("file_id", "pos").agg(F.count(F.lit(1)).alias("emitted_cells")))
    return (bad.join(emitted, ["file_id", "pos"], "left")
            .select("file_id", "pos", "year_label",
                    F.coalesce("emitted_cells", F.lit(0)).cast("bigint").alias("emitted_cells")))


def year_label_validation(lines: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Kept columns with a non-integer year label and how many counts they would emit."""
    lay = stored_layouts(lines) if layouts is None else layouts
    return _emitted_below(layout_columns(lay).where(~is_year("year_label")).select("file_id", "pos", "year_label"), lines, lay)


def counts_without_year(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Kept columns whose year label gives no ``int`` year, too large numbers included, and their emitted counts."""
    return _emitted_below(bad_year_columns(layouts), lines, layouts)


def short_files(lines: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Files with fewer than four records: ``(file_id, records)``, including files of blank lines only."""
    lay = file_layouts(lines) if layouts is None else layouts
    all_files = lines.select("file_id").distinct()
    return (all_files.join(lay.select("file_id", "header_records"), "file_id", "left")
            .select("file_id", F.coalesce("header_records", F.lit(0)).cast("bigint").alias("records"))
            .where(F.col("records") < HEADER_RECORDS))


def _record_keys(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """``(file_id, sex, age_group)`` of the kept records of the files in ``layouts``."""
    cells = records(lines).select("file_id", "line_no", csv_cell("line", 0).alias("sex_cell"), csv_cell("line", 1).alias("age_cell"))
    data = cells.join(layouts.select("file_id", "last_header_line"), "file_id").where("line_no > last_header_line")
    return keyed_records(data).where(_has_keys()).select("file_id", "sex", "age_group")


def record_sets(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """``(file_id, record_set)`` of files with kept records; equal if the files have the same sexes and age groups."""
    return _record_keys(lines, layouts).groupBy("file_id").agg(
        F.sha2(F.to_json(F.sort_array(F.collect_set(F.struct("sex", "age_group")))), 256).alias("record_set"))


def record_parts(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """``(sex, age_group, part)``: two records are in one part if every export has both of them or neither.

    ``layouts`` have the ``record_set`` of their export, of which one export is
    read.  The numbers of the parts are not the same each time, so the result has to be stored.
    """
    one_of_each = layouts.groupBy("record_set").agg(F.min("file_id").alias("file_id"))
    held = _record_keys(lines, layouts.join(one_of_each, "file_id", "left_semi")).distinct()
    # Two 64-bit hashes of the exports that hold a record stand for them, however many there are.
    holders = [F.bit_xor(F.xxhash64(F.lit(seed), "file_id")).alias(f"_holders{seed}") for seed in (1, 2)]
    parts = (held.groupBy("sex", "age_group").agg(*holders).groupBy("_holders1", "_holders2")
             .agg(F.collect_list(F.struct("sex", "age_group")).alias("_records")))
    return parts.select(F.monotonically_increasing_id().alias("part"), "_records").select("part", F.inline("_records"))


def part_cells(kept: DataFrame, parts: DataFrame, layouts: DataFrame, tasks: int, *extra: str) -> DataFrame:
    """Cells of :func:`kept_records` added up over the records of each part: ``(file_id, extra..., part, labels..., year, deaths)``.

    Only numbers are moved and added up; the labels of a column are looked up for its sums.
    """
    counts = kept.join(parts, ["sex", "age_group"]).select("file_id", "part", "counts").repartition(tasks, "file_id", "part")
    sums = (counts.select("file_id", "part", F.posexplode_outer("counts").alias("_i", "deaths")).where("_i IS NOT NULL")
            .groupBy("file_id", "part", "_i").agg(F.sum(F.greatest("deaths", F.lit(0))).alias("deaths")))
    return (sums.join(layouts.select("file_id", *extra, *LAYOUT_ARRAYS), "file_id")
            .where(F.get(F.col("complete"), F.col("_i")))
            .select("file_id", *extra, "part", *_column_labels("_i"), _column_year("_i"), "deaths"))


def only_current_columns(layouts: DataFrame, *period: str) -> DataFrame:
    """Layouts without the columns that a later export of the same ``period`` publishes again for the same records.

    ``layouts`` have the columns of ``period``, ``record_set`` and ``publication``.
    The labels of the columns left are in the layout arrays; ``current`` flags
    them among all value columns, for :func:`current_values`.
    """
    columns = layout_columns(layouts, complete_only=False).withColumn("year", year_from_label("year_label"))
    columns = columns.join(layouts.select("file_id", "record_set", "publication", *period), "file_id")
    latest = Window.partitionBy(*period, "record_set", "area", "year", "month").orderBy(F.desc("publication"))
    usable = (F.col("area") != "") & F.col("year").isNotNull() & (F.col("month") != "")
    flags = (columns.select("file_id", "pos", (usable & (F.rank().over(latest) == 1)).alias("current"))
             .groupBy("file_id").agg(F.sort_array(F.collect_list(F.struct("pos", "current")))["current"].alias("current")))
    kept = {name: F.filter(name, lambda _, i: F.get(F.col("current"), i)) for name in ("area_at", "year_at", "month_at", "complete")}
    return layouts.join(flags.where(F.array_contains("current", True)), "file_id").withColumns(kept)


def current_values(data: DataFrame) -> DataFrame:
    """Data records with the value cells of their ``current`` columns only."""
    return data.withColumn("values", F.filter("values", lambda _, i: F.get(F.col("current"), i)))


#: Cells that are compared with others of their record or file are dealt out in so many to a task, which keeps them in memory.
CELLS_PER_TASK = 1_000_000
MAX_TASKS = 10_000


def comparing_tasks(layouts: DataFrame) -> int:
    """How many tasks the cells of the files in ``layouts`` are dealt out to."""
    cells = layouts.agg(F.sum(F.col("width").cast("double") * (F.col("last_line") + 1))).first()[0] or 0
    least = int(layouts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, min(MAX_TASKS, int(cells / CELLS_PER_TASK)))


# ---------------------------------------------------------------------------
# Diagnostics
# ---------------------------------------------------------------------------

def crosstab_subtotal_check(lines: DataFrame) -> DataFrame:
    """Published ``Total`` cells that differ from the sum of the same record's area cells.

    Whole records of the files with such a column are dealt out to tasks; their
    cells collapse there per (year, month) into the sum of the areas and the
    list of published totals.
    """
    layouts = stored_layouts(lines).where(F.array_contains("areas", SUBTOTAL_LABEL))
    kept = kept_records(data_records(lines, layouts, numbered=True)).select(
        "file_id", "record_idx", "sex", "age_group", "counts", *LAYOUT_ARRAYS)
    cells = record_cells(kept.repartition(comparing_tasks(layouts), "file_id", "record_idx"), "record_idx")
    is_total = F.col("area") == SUBTOTAL_LABEL
    periods = cells.groupBy("file_id", "record_idx", "sex", "age_group", "year_label", "month").agg(
        F.coalesce(F.sum(F.when(~is_total, F.col("deaths"))), F.lit(0)).cast("bigint").alias("summed"),
        F.collect_list(F.when(is_total, F.struct("pos", F.col("deaths").alias("published")))).alias("_totals"))
    return (periods.select("*", F.inline("_totals")).where(F.col("published") != F.col("summed"))
            .select("file_id", "record_idx", "pos", "sex", "age_group", "year_label", "month",
                    F.col("published").cast("bigint").alias("published"), "summed"))


def crosstab_quality_report(lines: DataFrame) -> DataFrame:
    """Per file: columns kept and dropped, records kept, unparsed cells, rows and deaths emitted.

    All figures of the data records come from one pass over their cells.  The
    header lines are read for the layouts and the others for that pass, so that
    repartitioned text is shuffled once.
    """
    lay = stored_layouts(lines, last_header_line_no(lines))
    data = lines.where(F.col("line_no") > lay.agg(F.min("last_header_line")).first()[0])
    kept_columns = F.size(F.filter("complete", lambda c: c))
    columns = lay.select("file_id", kept_columns.cast("int").alias("kept_columns"),
                         (F.size("complete") - kept_columns).cast("int").alias("dropped_columns"))
    cells = keyed_records(data_records(data, lay)).select(
        "file_id", _has_keys().alias("_keyed"), "complete", F.posexplode_outer("values").alias("_i", "value"))
    # A record counts at its first cell; one without value cells has a single row without an index.
    first = F.coalesce(F.col("_i"), F.lit(0)) == 0
    kept_text = F.when(F.col("_keyed") & F.get(F.col("complete"), F.col("_i")), F.col("value"))
    cells = cells.select("file_id", first.alias("_first"), "_keyed", strip_unicode(kept_text).alias("_text"))
    cells = cells.withColumn("_deaths", parse_count("_text"))
    unparsed = (F.col("_text") != "") & ~F.col("_text").rlike(DECIMAL_PATTERN)
    figures = cells.groupBy("file_id").agg(
        F.count_if("_first").alias("data_records"),
        F.count_if(F.col("_first") & F.col("_keyed")).alias("kept_records"),
        F.count_if(unparsed).alias("unparsed_cells"),
        F.count_if(F.col("_deaths") > 0).alias("emitted_rows"),
        F.sum(F.greatest("_deaths", F.lit(0))).alias("emitted_deaths"))
    return columns.join(figures, "file_id", "left").select(
        "file_id", "kept_columns", "dropped_columns",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
          ("data_records", "kept_records", "unparsed_cells", "emitted_rows", "emitted_deaths")])


def crosstab_inspection(lines: DataFrame) -> DataFrame:
    """Per file: records, blank lines, width, smallest and largest record, data records, header_ok."""
    is_rec = ~is_blank_line("line")
    n_cells = F.when(is_rec, F.size(split_csv_record("line")))
    per_file = lines.groupBy("file_id").agg(
        F.sum(is_rec.cast("long")).alias("records"),
        F.sum((~is_rec).cast("long")).alias("blank_lines"),
        F.min(n_cells).cast("int").alias("min_cells"),
        F.max(n_cells).cast("int").alias("max_cells"))
    width = file_layouts(lines).select("file_id", "width")
    return (per_file.join(width, "file_id", "left")
            .select("file_id", "records", "blank_lines", "width", "min_cells", "max_cells",
                    F.greatest(F.col("records") - HEADER_RECORDS, F.lit(0)).cast("bigint").alias("data_records"),
                    (F.col("records") >= HEADER_RECORDS).alias("header_ok")))


def charset_audit(export_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per crosstab export: declared charset, line count and lines holding U+FFFD."""
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("line").contains("�").cast("long")).alias("damaged_lines"))
    files = export_files.where(F.col("kind") == "crosstab").select("file_id", "charset")
    return (files.join(per_file, "file_id", "left")
            .select("file_id", "charset",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("damaged_lines", F.lit(0)).cast("bigint").alias("damaged_lines")))
