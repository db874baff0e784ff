"""Format conversations as training text with a loss mask, validated by round-trip parsing."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.chat_template import INSTRUCT, ChatTemplate, Turn, unescape
from tillhouse.llm.frames import prepare_workers, valid_text
from tillhouse.llm.words import BATCH_BYTES, split_batches

_PART_SCHEMA = (
    "conv_id long, block long, part int, text string, loss_spans array<struct<start: int, end: int>>, "
    "n_turns int, escaped_turns int"
)
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "escaped_turns long"
)
# Fixed size added to each row's text length, so that batches of empty turns are also bounded.
_ROW_OVERHEAD = 256


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT,
    trained_role: str = "assistant",
    block_turns: int = 256,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into formatted ``text`` with its ``loss_spans``.

    Each text is escaped until it parses back to exactly its input turns, so content can't be mistaken for a control
    string. Spans (zero-based code point offsets, end-exclusive) cover the text of ``trained_role``, excluding markers.

    A typical conversation produces one row. Long ones are split at turn boundaries: each ``block`` of ``block_turns``
    turn numbers is processed independently by one task, which starts a new ``part`` after about ``part_chars``
    characters. Concatenating the texts in block and part order gives the full conversation.

    A null role or text is treated as empty. Rows with the same turn number are all kept, including duplicates, and
    ordered by role and text. Null turn numbers sort last, and rows with a null ``conv_id`` form one conversation.
    Other columns are ignored.
    """
    normalised_df = turns_df.select(
        F.col("conv_id").cast("long"),
        F.floor(F.col("turn") / block_turns).alias("block"),
        "turn",
        *[
            F.coalesce(valid_text(name), F.lit("")).alias(name)
            for name in ("role", "text")
        ],
    )
    sort_columns = ["conv_id", "block", F.asc_nulls_last("turn"), "role", "text"]
    sorted_df = normalised_df.repartition("conv_id", "block").sortWithinPartitions(
        *sort_columns
    )
    return _map_partitions(
        sorted_df,
        partial(_format_partition, template, trained_role, part_chars),
        _PART_SCHEMA,
    )


def compute_chat_digests(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Parse the output of ``format_chats`` and return one row of counts and checksums per conversation.

    ``turns_sha256`` covers the role and text of every parsed turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text within the loss spans. Checksums are order-dependent, so each
    conversation is streamed through a single task, one part at a time.
    """
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("block"), "part"
    )
    return _map_partitions(
        sorted_df, partial(_digest_partition, template), _DIGEST_SCHEMA
    )


def _format_partition(
    template: ChatTemplate, trained_role: str, part_chars: int, rows: Iterable[dict]
) -> Iterator[dict]:
    for (conv_id, block), block_rows in groupby(rows, itemgetter("conv_id", "block")):
        for part, part_rows in enumerate(_batch_by_chars(block_rows, part_chars)):
            text, parsed_turns, escaped_count = template.render(
                [Turn(row["role"], row["text"]) for row in part_rows]
            )
            yield {
                "conv_id": conv_id,
                "block": block,
                "part": part,
                "text": text,
                "loss_spans": [
                    (start, end)
                    for turn, start, end in parsed_turns
                    if turn.role == trained_role
                ],
                "n_turns": len(parsed_turns),
                "escaped_turns": escaped_count,
            }


def _digest_partition(template: ChatTemplate, rows: Iterable[dict]) -> Iterator[dict]:
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash, loss_hash = sha256(), sha256()
        counts = dict.fromkeys(
            ["n_turns", "loss_chars", "formatted_chars", "escaped_turns"], 0
        )
        for part in parts:
            for turn, _, _ in template.parse(part["text"]):
                turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                counts["n_turns"] += 1
            for span in part["loss_spans"]:
                loss_text = unescape(part["text"][span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                counts["loss_chars"] += len(loss_text)
            counts["formatted_chars"] += len(part["text"])
            counts["escaped_turns"] += part["escaped_turns"]
        yield {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **counts,
        }


def _batch_by_chars(rows: Iterable[dict], target_chars: int) -> Iterator[list[dict]]:
    """Group consecutive rows into batches of about ``target_chars`` characters."""
    batch, batch_chars = [], 0
    for row in rows:
        batch.append(row)
        batch_chars += len(row.get("text", "")) + _ROW_OVERHEAD
        if batch_chars >= target_chars:
            yield batch
            batch, batch_chars = [], 0
    if batch:
        yield batch


def _map_partitions(
    rows: DataFrame, transform: Callable[[Iterable[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``transform`` in order, in batches of bounded text size."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_rows = transform(
            row for batch in split_batches(batches) for row in batch.to_pylist()
        )
        return (
            pa.RecordBatch.from_pylist(output_batch, arrow_schema)
            for output_batch in _batch_by_chars(output_rows, BATCH_BYTES)
        )

    return rows.mapInArrow(process_partition, schema)
