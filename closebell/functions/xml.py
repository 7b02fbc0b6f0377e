"""Parse quotes from XML payloads.

A quote is any grandchild of the root, regardless of tag. Spark's ``from_xml`` needs tag names and
``xpath`` fails the task on malformed XML, so this step runs the standard library parser on Arrow
batches. Type conversion and validation are left to Spark expressions.
"""

from collections import Counter
from collections.abc import Callable
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Quote attribute names as they appear in the feed.
QUOTE_ATTRIBUTES = ("Symbol", "Open", "High", "Low", "Close", "Volume")

_QUOTE_ATTRIBUTES_TYPE = pa.struct([(name, pa.string()) for name in QUOTE_ATTRIBUTES])
_ATTRIBUTE_COUNT_TYPE = pa.struct(
    {"tag": pa.string(), "attribute": pa.string(), "quotes": pa.int64()}
)
_PAYLOAD_BATCH_SIZE = 64

Quotes = list[ElementTree.Element]


def extract_quote_attributes(payload: Column) -> Column:
    """Return each quote's raw attributes in document order, or null if the XML is malformed."""
    return _read_quotes(payload, _extract_attributes, _QUOTE_ATTRIBUTES_TYPE)


def count_quote_attributes(payload: Column) -> Column:
    """Count quotes per (tag, attribute), returning null if the XML is malformed."""
    return _read_quotes(payload, _count_attributes, _ATTRIBUTE_COUNT_TYPE)


def _read_quotes(
    payload: Column, extract: Callable[[Quotes], list], element_type: pa.DataType
) -> Column:
    return_type = pa.list_(element_type)

    def read_quotes(payloads: pa.Array) -> pa.Array:
        chunks = [pa.array([], return_type)]
        for start in range(0, len(payloads), _PAYLOAD_BATCH_SIZE):
            parsed = map(_parse, payloads.slice(start, _PAYLOAD_BATCH_SIZE).to_pylist())
            chunks.append(
                pa.array([quotes and extract(quotes) for quotes in parsed], return_type)
            )
        return pa.concat_arrays(chunks)

    return F.arrow_udf(read_quotes, from_arrow_type(return_type))(
        payload.cast("binary")
    )


def _parse(payload: bytes | None) -> Quotes | None:
    # The payload was decoded at ingestion, so its XML encoding declaration no longer applies.
    parser = ElementTree.XMLParser(encoding="utf-8")
    try:
        root = ElementTree.fromstring(payload or b"", parser)
    except ElementTree.ParseError:
        return None
    return [quote for container in root for quote in container]


def _extract_attributes(quotes: Quotes) -> list[dict[str, str]]:
    return [quote.attrib for quote in quotes]


def _count_attributes(quotes: Quotes) -> list[tuple[str, str, int]]:
    counts = Counter()
    for (tag, *names), quote_count in Counter(
        (quote.tag, *quote.attrib) for quote in quotes
    ).items():
        for attribute in set(map(_local_name, names)):
            counts[_local_name(tag), attribute] += quote_count
    return [
        (tag, attribute, count) for (tag, attribute), count in sorted(counts.items())
    ]


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]
