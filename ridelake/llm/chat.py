"""Vectorized chat template formatting of conversations for training.

Each turn is a fixed sequence of segments: markers, the role name where needed, and the text. Output offsets
are computed from the segment lengths, and NumPy scatters all segments of each type into a single Arrow
buffer per batch. This avoids building a string for each turn or conversation.
"""

import hashlib
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ridelake.llm import documents
from ridelake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from ridelake.operators.groups import flag_bloom_matches
from ridelake.scratch import materialize

_FORMATTED_SCHEMA = (
    "conv_id bigint, part struct<span: bigint, piece: bigint>, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class Template:
    """Chat template: the prefix and suffix markers for each known role, and the role to compute loss on.

    For an unknown role, the name goes between the first two markers of ``other_role`` and the text between
    the last two. All markers and the ``reserved`` strings are control strings. Each must have at least two
    characters, contain no backslash, and not overlap another.
    """

    roles: Mapping[str, tuple[str, str]]
    other_role: tuple[str, str, str]
    reserved: tuple[str, ...] = ()
    trained_role: str = "assistant"

    def control_strings(self) -> list[str]:
        """Return the strings that may appear in the output only as markers."""
        markers = (marker for pair in self.roles.values() for marker in pair)
        return sorted({*markers, *self.other_role, *self.reserved})

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse a formatted conversation back into ``(role, text)`` pairs."""
        role_by_prefix = {prefix: role for role, (prefix, _) in self.roles.items()}
        tokens = iter(
            re.split(
                f"({'|'.join(map(re.escape, self.control_strings()))})", formatted
            )[1:]
        )
        pairs = zip(tokens, tokens)
        for prefix, text in pairs:
            role, text = (
                (role_by_prefix[prefix], text)
                if prefix in role_by_prefix
                else (unescape(text), next(pairs)[1])
            )
            yield role, unescape(text)
            next(pairs)


INSTRUCTION_TEMPLATE = Template(
    roles={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other_role=("[ROLE]", "[SAYS]", "[/ROLE]"),
    reserved=("<s>",),
)


def format_conversations(
    turns: DataFrame, template: Template = INSTRUCTION_TEMPLATE, part_turns: int = 1024
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` into a formatted ``text`` per conversation.

    ``loss_spans`` locates the trained role's texts as zero-based code point offsets. Roles and texts are
    escaped by inserting a backslash after each backslash and after the first character of each control string.

    A conversation produces one row if it has at most ``part_turns`` turns, all numbered in
    ``[0, part_turns)``. Otherwise it is split into rows of at most ``part_turns`` turns, to be concatenated
    in ``part`` order. ``whole`` guarantees that a row holds a complete conversation, so consumers only need
    to reassemble the other rows.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are kept as separate turns. Rows with a null id form one conversation. Other columns
    are ignored, and empty input returns no rows.
    """
    normalized_turns = turns.select(
        F.col("conv_id").cast("bigint"),
        F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(2**63 - 1)).alias("span"),
        "turn",
        documents.text("role").alias("role"),
        documents.text(),
    )
    is_single_part = F.every(F.col("span") == 0) & (F.count("*") <= part_turns)
    multipart_convs = (
        normalized_turns.groupBy("conv_id")
        .agg(is_single_part.alias("whole"))
        .where("NOT whole")
    )
    flagged_turns = flag_bloom_matches(
        normalized_turns, materialize(multipart_convs.select("conv_id"))
    )
    single_part = _format_parts(
        flagged_turns.where("NOT maybe_listed"), template, part_turns
    )
    maybe_multipart = _format_parts(
        flagged_turns.where("maybe_listed"), template, part_turns
    )
    return single_part.withColumn("whole", F.lit(True)).union(
        maybe_multipart.withColumn("whole", F.lit(False))
    )


def digest_conversations(
    formatted: DataFrame, template: Template = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse formatted conversations and compute checksums to verify their turns and loss masks.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans. Parts are hashed
    incrementally, so a conversation need not fit in memory. Rows marked ``whole`` are not shuffled.
    """

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in slice_batches(batches) for part in batch.to_pylist())
        rows = (
            _digest_conversation(conv_id, group, template)
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        )
        for chunk in batched(rows, 4096):
            yield pa.RecordBatch.from_pylist(chunk, _DIGEST_SCHEMA)

    sorted_parts = (
        formatted.where("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = from_arrow_schema(_DIGEST_SCHEMA)
    return (
        formatted.where("whole")
        .mapInArrow(digest_batches, schema)
        .union(sorted_parts.mapInArrow(digest_batches, schema))
    )


def unescape(text: str) -> str:
    """Reverse the escaping applied to a role or text during formatting."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


def _format_parts(turns: DataFrame, template: Template, part_turns: int) -> DataFrame:
    window = Window.partitionBy("conv_id", "span").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    ranked = turns.withColumn("rank", F.row_number().over(window) - 1)
    role_name = F.when(F.col("role").isin(*template.roles), "").otherwise(
        _escape("role", template)
    )
    turn = F.struct(
        "rank", "role", role_name.alias("name"), _escape("text", template).alias("text")
    )
    parts = ranked.groupBy(
        "conv_id", "span", F.floor(F.col("rank") / part_turns).alias("piece")
    ).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.sum(F.octet_length("text") + 64).alias("size"),
    )
    parts = parts.withColumn("part", F.struct("span", "piece"))
    return parts.mapInArrow(
        partial(_render_batches, template=template), _FORMATTED_SCHEMA
    )


def _escape(column: str, template: Template) -> Column:
    first_char_patterns = (
        rf"\Q{control[0]}\E(?=\Q{control[1:]}\E)"
        for control in template.control_strings()
    )
    return F.regexp_replace(column, "|".join([r"\\", *first_char_patterns]), r"$0\\")


def _render_batches(
    batches: Iterator[pa.RecordBatch], template: Template
) -> Iterator[pa.RecordBatch]:
    role_markers = [
        *((prefix, "", suffix) for prefix, suffix in template.roles.values()),
        template.other_role,
    ]
    prefixes, separators, suffixes = map(pa.array, zip(*role_markers))
    for batch in slice_batches(batches, measure=itemgetter("size")):
        _, roles, names, texts = batch["turns"].flatten().flatten()
        role_idx = (
            pc.index_in(roles, pa.array(template.roles.keys()))
            .fill_null(len(template.roles))
            .to_numpy()
        )
        turn_idx = np.arange(len(roles))
        # Each segment type is dictionary-encoded: an array of strings plus one index into it per turn.
        segments = [
            (prefixes, role_idx),
            (names, turn_idx),
            (separators, role_idx),
            (texts, turn_idx),
            (suffixes, role_idx),
        ]
        turn_offsets = lengths_to_offsets(batch["turns"].value_lengths())

        byte_offsets = _segment_offsets(segments, pc.binary_length)
        output = pa.allocate_buffer(byte_offsets[-1])
        for segment_idx, (strings, indices) in enumerate(segments):
            _scatter(
                strings,
                indices,
                np.frombuffer(output, np.uint8),
                byte_offsets[segment_idx : -1 : len(segments)],
            )
        row_offsets = pa.array(byte_offsets[turn_offsets * len(segments)], pa.int32())
        formatted = pa.StringArray.from_buffers(
            len(batch), row_offsets.buffers()[1], output
        )

        char_offsets = _segment_offsets(segments, pc.utf8_length)[:-1].reshape(
            -1, len(segments)
        )
        char_offsets -= np.repeat(
            char_offsets[turn_offsets[:-1], :1], np.diff(turn_offsets), axis=0
        )
        loss_turns = np.flatnonzero(pc.equal(roles, template.trained_role))
        spans = pa.StructArray.from_arrays(
            [char_offsets[loss_turns, -2], char_offsets[loss_turns, -1]],
            ["start", "end"],
        )
        loss_spans = to_list_array(spans, np.searchsorted(loss_turns, turn_offsets))
        yield pa.record_batch(
            {
                "conv_id": batch["conv_id"],
                "part": batch["part"],
                "text": formatted,
                "loss_spans": loss_spans,
            }
        )


def _segment_offsets(
    segments: list[tuple[pa.Array, np.ndarray]],
    length_fn: Callable[[pa.Array], pa.Array],
) -> np.ndarray:
    return lengths_to_offsets(
        np.column_stack(
            [length_fn(strings).to_numpy()[indices] for strings, indices in segments]
        ).ravel()
    )


def _scatter(
    strings: pa.Array, indices: np.ndarray, output: np.ndarray, dest_offsets: np.ndarray
) -> None:
    """Copy the bytes of ``strings[indices[i]]`` into ``output`` at ``dest_offsets[i]``, vectorized over i."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :]
    lengths = offsets[indices + 1] - offsets[indices]
    output[concat_ranges(dest_offsets, lengths)] = np.frombuffer(data or b"", np.uint8)[
        concat_ranges(offsets[indices], lengths)
    ]


def _digest_conversation(
    conv_id: int | None, parts: Iterator[dict], template: Template
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_DIGEST_SCHEMA.names, values))
