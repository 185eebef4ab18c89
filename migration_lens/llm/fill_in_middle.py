"""Fill-in-the-middle (FIM) examples (Bavarian et al., 2022), assembled with a secondary sort.

A text is split at unit boundaries (lines by default) into prefix, middle and suffix. The example puts the middle
last and precedes each section with a marker. The map side does no reordering: it emits chunks of units in source
order, keyed by row key and output position. Partitioning by the row key and sorting by the composite key then
streams each example to the consumer chunk by chunk.

The inverse transform uses only an example's format and output. It finds the markers, keys the chunks by section,
and sorts again. Chunks that are already in their row's partition are not shuffled a second time.
"""

import hashlib
import math
import re
import struct
import zlib
from array import array
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, product

from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migration_lens.errors import InputError
from migration_lens.llm.batches import sanitize_text

PREFIX, MIDDLE, SUFFIX = range(3)
PLAIN_FORMAT = "plain"
SECTION_ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
METADATA_SCHEMA = (
    "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint"
)
# Sort key of the header record, which holds the row's metadata. It sorts before every chunk position.
HEADER_POSITION = ()
PARTITION_BYTES = 16 << 20

# Row key: (content hash, input partition index, earlier occurrences of that hash in the partition).
Row = tuple[int, int, int]
Record = tuple[tuple[Row, tuple[int, ...]], object]


@dataclass(frozen=True)
class FimConfig:
    """Settings for the FIM transform. All random choices are determined by ``seed`` and the doc_id alone.

    Attributes:
        percent: percentage of texts that are transformed.
        suffix_first_percent: percentage of transformed texts that use the suffix-first (SPM) format.
        markers: sentinel tokens for the prefix, middle and suffix.
        unit: regex whose matches end at the allowed split points. Matches may be empty, but units never are.
        piece_chars: maximum chunk length, unless a single unit is longer. Does not affect results.
    """

    seed: int = 7
    percent: int = 100
    suffix_first_percent: int = 50
    markers: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    unit: str = r"[^\n]*\n|[^\n]+"
    piece_chars: int = 1 << 16

    def __post_init__(self):
        has_overlap = any(
            (left != right and left in right)
            or any(right.startswith(left[offset:]) for offset in range(1, len(left)))
            for left, right in product(self.markers, repeat=2)
        )
        if has_overlap or len(set(self.markers)) != 3:
            raise InputError(
                "there must be three markers, and none may contain or overlap itself or another"
            )
        if not (0 <= self.percent <= 100 and 0 <= self.suffix_first_percent <= 100):
            raise InputError("percentages lie from 0 to 100")
        try:
            re.compile(self.unit)
        except re.error as error:
            raise InputError(
                f"the pattern of the units does not compile: {error}"
            ) from error

    def cut(
        self, doc_id: int | None, text: str
    ) -> tuple[tuple, Iterator[tuple[int, str]]]:
        """Return a text's ``METADATA_SCHEMA`` values and its ``(output position, chunk)`` pairs in source order."""
        end_offsets = chain(
            [0], map(re.Match.end, re.finditer(self.unit, text)), [len(text)]
        )
        # Use eight bytes per unit, shared between the sections, since a text may consist entirely of newlines.
        boundaries = memoryview(array("q", (end for end, _ in groupby(end_offsets))))
        num_units = len(boundaries) - 1
        digest = hashlib.sha256(
            f"{self.seed}:{'' if doc_id is None else doc_id}".encode()
        ).digest()
        split_hash_a, split_hash_b, sample_hash, format_hash = struct.unpack_from(
            ">4I", digest
        )
        if (
            not text
            or sample_hash % 100 >= self.percent
            or any(marker in text for marker in self.markers)
        ):
            return (doc_id, num_units, PLAIN_FORMAT, None, None), self._chunks(
                text, boundaries
            )

        form = "spm" if format_hash % 100 < self.suffix_first_percent else "psm"
        middle_start, middle_end = sorted(
            (split_hash_a % (num_units + 1), split_hash_b % (num_units + 1))
        )
        sections = (
            boundaries[: middle_start + 1],
            boundaries[middle_start : middle_end + 1],
            boundaries[middle_end:],
        )
        metadata = (
            doc_id,
            num_units,
            form,
            boundaries[middle_start],
            boundaries[middle_end] - boundaries[middle_start],
        )
        return metadata, self._marked_chunks(text, sections, SECTION_ORDERS[form])

    def in_text_order(
        self, form: str, output: Iterable[str]
    ) -> Iterator[tuple[tuple[int, int], str]]:
        """Strip the markers from an output and yield its chunks with sort keys that restore the source order."""
        if form == PLAIN_FORMAT:
            yield from (((PREFIX, index), chunk) for index, chunk in enumerate(output))
            return
        split_on_markers = re.compile(
            f"({'|'.join(map(re.escape, self.markers))})"
        ).split
        section = PREFIX
        for index, part in enumerate(
            part for chunk in output for part in split_on_markers(chunk) if part
        ):
            if part in self.markers:
                section = self.markers.index(part)
            else:
                yield (section, index), part

    def _marked_chunks(
        self, text: str, sections: tuple, order: tuple[int, ...]
    ) -> Iterator[tuple[int, str]]:
        sizes = [
            len(marker) + boundaries[-1] - boundaries[0]
            for marker, boundaries in zip(self.markers, sections)
        ]
        for section, (marker, boundaries) in enumerate(zip(self.markers, sections)):
            start = sum(sizes[preceding] for preceding in order[: order.index(section)])
            chunks = self._chunks(text, boundaries)
            yield start, marker + next(chunks, (0, ""))[1]
            yield from (
                (start + len(marker) + offset, chunk) for offset, chunk in chunks
            )

    def _chunks(
        self, text: str, boundaries: Sequence[int]
    ) -> Iterator[tuple[int, str]]:
        """Split the text between the first and last boundary into chunks of whole units, with relative offsets."""
        start = 0
        while start < len(boundaries) - 1:
            end = max(
                start + 1,
                bisect_right(boundaries, boundaries[start] + self.piece_chars) - 1,
            )
            yield boundaries[start] - boundaries[0], text[
                boundaries[start] : boundaries[end]
            ]
            start = end


def apply_fim(docs: DataFrame, rule: FimConfig = FimConfig()) -> DataFrame:
    """Build each row's example: doc_id, unit count ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    A text that is empty or contains a marker stays plain and has null section sizes. Null text is treated as
    empty. Equal split points give an empty middle. A null doc_id is hashed as an empty string, and duplicate rows
    each produce the same example. Other columns are ignored, and empty input gives empty output. A task needs
    memory for a few copies of its longest text plus eight bytes per unit, and its sorts spill to disk.
    """

    def concat_chunks(records: Iterable[Record]) -> Iterator[tuple]:
        return ((*metadata, "".join(chunks)) for _, metadata, chunks in _rows(records))

    return _frame(
        docs,
        _build_output_pieces(docs, rule).mapPartitions(concat_chunks),
        f"{METADATA_SCHEMA}, output string",
    )


def invert_fim(examples: DataFrame, rule: FimConfig = FimConfig()) -> DataFrame:
    """Restore ``(doc_id, text)`` from doc_id, ``form`` and ``output``. A null form is plain; a null output is empty."""

    def strip_markers(split: int, rows: Iterable[tuple]) -> Iterator[Record]:
        for row_key, (doc_id, output, form) in _with_row_keys(split, rows):
            yield (row_key, HEADER_POSITION), doc_id
            yield from (
                ((row_key, position), chunk)
                for position, chunk in rule.in_text_order(
                    form or PLAIN_FORMAT, [output]
                )
            )

    def concat_chunks(records: Iterable[Record]) -> Iterator[tuple]:
        return ((doc_id, "".join(chunks)) for _, doc_id, chunks in _rows(records))

    outputs = examples.select(
        F.col("doc_id").cast("bigint"), sanitize_text("output").alias("text"), "form"
    )
    sorted_records = _repartition_and_sort(
        outputs.rdd.mapPartitionsWithIndex(strip_markers), _partitions(outputs)
    )
    return _frame(
        examples,
        sorted_records.mapPartitions(concat_chunks),
        "doc_id bigint, text string",
    )


def compute_round_trip_digests(
    docs: DataFrame, rule: FimConfig = FimConfig()
) -> DataFrame:
    """Run ``apply_fim`` and ``invert_fim`` in one job, returning ``output_sha256`` and ``restored_sha256``.

    Chunks are hashed incrementally, so neither text is ever materialised in full.
    """

    def strip_markers(records: Iterable[Record]) -> Iterator[Record]:
        for row_key, metadata, chunks in _rows(records):
            digest, form = hashlib.sha256(), metadata[2]
            yield from (
                ((row_key, position), chunk)
                for position, chunk in rule.in_text_order(
                    form, _stream_with_digest(chunks, digest)
                )
            )
            yield (row_key, HEADER_POSITION), (*metadata, digest.hexdigest())

    def hash_restored_text(records: Iterable[Record]) -> Iterator[tuple]:
        for _, metadata, chunks in _rows(records):
            digest = hashlib.sha256()
            for chunk in chunks:
                digest.update(chunk.encode())
            yield *metadata, digest.hexdigest()

    output = _build_output_pieces(docs, rule)
    restored_records = _repartition_and_sort(
        output.mapPartitions(strip_markers, preservesPartitioning=True),
        output.getNumPartitions(),
    )
    return _frame(
        docs,
        restored_records.mapPartitions(hash_restored_text),
        f"{METADATA_SCHEMA}, output_sha256 string, restored_sha256 string",
    )


def _build_output_pieces(docs: DataFrame, rule: FimConfig) -> RDD:
    """Return each row's metadata record followed by its output chunks in order."""
    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    return _repartition_and_sort(
        texts.rdd.mapPartitionsWithIndex(partial(_emit_records, rule)),
        _partitions(texts),
    )


def _emit_records(
    rule: FimConfig, split: int, texts: Iterable[tuple]
) -> Iterator[Record]:
    for row_key, (doc_id, text) in _with_row_keys(split, texts):
        metadata, chunks = rule.cut(doc_id, text)
        yield (row_key, HEADER_POSITION), metadata
        yield from (((row_key, (position,)), chunk) for position, chunk in chunks)


def _with_row_keys(split: int, rows: Iterable[tuple]) -> Iterator[tuple[Row, tuple]]:
    """Key rows by content hash, so that a retried task sends each row to the same partition."""
    occurrences = Counter()
    for values in rows:
        content_hash = int.from_bytes(
            hashlib.sha256("\0".join(map(str, values)).encode()).digest()[:8]
        )
        yield (content_hash, split, occurrences[content_hash]), values
        occurrences[content_hash] += 1


def _partitions(texts: DataFrame) -> int:
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 256)).first()[0] or 0
    return max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / PARTITION_BYTES),
    )


def _repartition_and_sort(records: RDD, num_partitions: int) -> RDD:
    return records.repartitionAndSortWithinPartitions(
        num_partitions, _hash_partition_key
    )


def _hash_partition_key(key: tuple[Row, tuple]) -> int:
    """Hash the full row key, so that duplicate rows do not cause partition skew."""
    return zlib.crc32(struct.pack("<3Q", *key[0]))


def _rows(records: Iterable[Record]) -> Iterator[tuple[Row, object, Iterator[str]]]:
    """Group sorted records into ``(row key, header, chunks)``. Consume the chunks before advancing to the next row."""
    for row_key, group in groupby(records, key=lambda record: record[0][0]):
        values = (value for _, value in group)
        yield row_key, next(values), values


def _stream_with_digest(chunks: Iterable[str], digest: object) -> Iterator[str]:
    for chunk in chunks:
        digest.update(chunk.encode())
        yield chunk


def _frame(source: DataFrame, rows: RDD, schema: str) -> DataFrame:
    return source.sparkSession.createDataFrame(rows, schema, verifySchema=False)
