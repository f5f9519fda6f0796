"""Broker messages read through a decoder of the caller's choice.

A decoder turns a message's bytes into the texts of its fields, in order, or null where the
bytes are not of its form. Those here cover delimited text, CSV and JSON; any function from
a binary column to an ``array<string>`` column will do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions.text import split_fields

Decoder = Callable[[Column], Column]


def _text(value: Column) -> Column:
    """The bytes as text; null where they are not UTF-8."""
    return F.when(F.is_valid_utf8(value.cast("string")), value.cast("string"))


def text_fields(separator: str) -> Decoder:
    """Plain text whose fields stand between separators; empty fields at its end do not count."""
    return lambda value: split_fields(_text(value), separator)


def _up_to_last(values: list[Column]) -> Column:
    """The values up to the last one that is there; null if none is."""
    # Asked from the end, most records answer at once.
    last = F.lit(None).cast("int")
    for i, v in enumerate(values):
        last = F.when(v.isNotNull(), i + 1).otherwise(last)
    return F.slice(F.array(*values), F.lit(1), last)


def csv_fields(most: int) -> Decoder:
    """One CSV record, of which the first ``most`` fields are read. Fields may be quoted; a quote inside is doubled."""
    schema = ", ".join(f"f{i} string" for i in range(most))
    options = {"quote": '"', "escape": '"', "emptyValue": "", "nullValue": "\0", "maxCharsPerColumn": "-1"}

    def fields(value: Column) -> Column:
        # As the element of an array the record is parsed once, however many fields are taken from it.
        records = F.array(F.from_csv(_text(value), schema, options))
        found = F.get(F.transform(records, lambda r: _up_to_last([r[f"f{i}"] for i in range(most)])), 0)
        return F.transform(found, lambda f: F.coalesce(f, F.lit("")))

    return fields


def json_fields(names: list[str]) -> Decoder:
    """A JSON object that holds the fields by name; null stands for those it leaves out before its last."""
    def fields(value: Column) -> Column:
        entries = F.array(F.from_json(_text(value), "map<string,string>"))
        return F.get(F.transform(entries, lambda e: _up_to_last([F.try_element_at(e, F.lit(name)) for name in names])), 0)

    return fields


def read_messages(messages: DataFrame, decoder: Decoder, accept: Callable[[Column], Column],
                  value: str = "value") -> tuple[DataFrame, DataFrame]:
    """``messages`` with their ``fields`` in place of the bytes, and those that cannot be decoded, with their bytes.

    ``accept`` judges the fields, for example their number; null counts as refused. Works on tables and on streams.
    """
    decoded = messages.select("*", F.explode(F.array(decoder(F.col(value)))).alias("fields"))
    good = F.coalesce(F.col("fields").isNotNull() & accept(F.col("fields")), F.lit(False))
    return decoded.filter(good).drop(value), decoded.filter(~good).drop("fields")
