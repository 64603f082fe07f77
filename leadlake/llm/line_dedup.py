"""Remove groups of lines that repeat across a corpus, keeping the first occurrence.

Every three neighbouring lines form a window. A window that stands anywhere earlier (by document id, then by
place) marks its lines; overlapping windows merge, and the marked lines go.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.storage import stored, unused


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """The rows of ``docs`` with later occurrences of repeated line windows taken out of their text.

    Lines are compared without surrounding white space, and blank lines don't count as lines of a window; a
    text with fewer than ``width`` other lines stays as it is. All columns of ``docs`` stay; ``text_col``
    changes, null stays null, and a text may end up empty. Rows equal in id and text are one document here:
    they are treated alike. A null id comes first.
    """
    names, key, marked = docs.columns, unused(docs, "key"), unused(docs, "marks")
    rows = docs.withColumn(key, F.xxhash64(id_col, text_col))
    windows = stored(rows.select(F.col(id_col).alias("id"), F.col(key).alias("key"), F.col(text_col).alias("text")).mapInArrow(
        lambda batches: _window_batches(batches, width),
        f"id {docs.schema[id_col].dataType.simpleString()}, key long, line int, window long"), "line-windows")
    place = F.struct("id", "key", "line")
    first = stored(windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                   .where("first <> last").select("window", "first"), "first-windows")
    later = windows.join(first, "window").where(place > F.col("first"))
    marks = later.groupBy(F.col("key").alias(key)).agg(F.collect_set("line").alias(marked))
    return rows.join(marks, key, "left").withColumn(text_col, F.when(
        F.col(marked).isNull(), F.col(text_col)).otherwise(_without(width)(text_col, marked))).select(*names)


def _line_places(text: str) -> list[int]:
    return [i for i, line in enumerate(text.split("\n")) if line and not line.isspace()]


def _window_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The hash of every window, with the place of its first line among the lines that aren't blank."""
    for batch in batches:
        row, line, window = [], [], []
        for k, text in enumerate(batch.column("text")):
            text = text.as_py()
            lines = [x for x in map(str.strip, text.split("\n")) if x] if text else []
            for i in range(len(lines) - width + 1):
                row.append(k)
                line.append(i)
                window.append(xxhash.xxh3_64_intdigest("\n".join(lines[i:i + width])) - (1 << 63))
        row = pa.array(row, pa.int64())
        yield pa.record_batch([batch.column("id").take(row), batch.column("key").take(row), pa.array(line, pa.int32()),
                               pa.array(window, pa.int64())], names=["id", "key", "line", "window"])


def _without(width: int):
    @F.arrow_udf("string")
    def without(texts: pa.Array, marks: pa.Array) -> pa.Array:
        out = []
        for text, starts in zip(texts, marks):
            text, starts = (text.as_py(), starts.as_py()) if starts.is_valid else (None, None)
            if text:
                places = _line_places(text)
                gone = {places[i] for s in starts for i in range(s, s + width)}
                text = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
            out.append(text)
        return pa.array(out, pa.string())
    return without
