"""Change tracking for a feed's latest records, backed by Spark's state store.

Spark calls Python once per state entry, and that overhead far exceeds the cost of processing a
hospital's few records. Keys are therefore hashed into buckets, each stored as one entry and merged
as one Arrow table. A micro-batch reads and writes only the buckets containing its keys, and emits
only the keys whose records changed. State never expires, so late records are always merged.

Spark also converts every input and output row of that call through pandas, which costs more than
the merge itself. Records are therefore serialized into chunks: rows that each hold many records
from one bucket in Arrow format.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, make_valid_utf8, nanvl, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wardlens.schemas import FLAG, NUMBER, TEXT, columns, extend_schema

# Approximate bytes a task buffers before chunking, so that each bucket's chunk has many records.
TARGET_BATCH_BYTES = 32 * 2**20

# Spark buffers 10,000 output rows at a time, so output chunks must be small.
CHANGES_PER_CHUNK = 64

_CHUNK_SCHEMA = "records binary"


def track_latest_record_changes(
    df: DataFrame,
    key_cols: Sequence[str],
    subkey_cols: Sequence[str],
    num_buckets: int,
    latest: int | None = None,
    section: str | None = None,
) -> DataFrame:
    """For each key that a batch changes, emit the records current ``before`` or ``after`` it.

    For each combination of ``key_cols`` and ``subkey_cols``, the record with the highest
    ``record_id`` is current. If ``latest`` is set, only that many of the highest subkeys are
    retained per key. Each record is emitted once per batch, with both flags. Columns must be string
    or numeric, and NaN is treated as null. The stream requires update mode and the same
    ``num_buckets`` across restarts.

    ``section`` optionally names a subkey column. Output for a changed key is then limited to the
    values of that column that had changes, plus the records where it is null.
    """
    record_schema = columns(**{field.name: field.dataType for field in df.schema})
    resolver = _LatestRecordResolver(
        to_arrow_schema(record_schema),
        tuple(key_cols),
        tuple(subkey_cols),
        latest,
        section,
    )
    output_schema = extend_schema(record_schema, before=FLAG, after=FLAG)
    string_cols = [field.name for field in record_schema if field.dataType == TEXT]
    float_cols = [field.name for field in record_schema if field.dataType == NUMBER]
    return (
        df.withColumns({name: make_valid_utf8(name) for name in string_cols})
        .withColumns({name: nanvl(name, lit(None)) for name in float_cols})
        .withColumn("_bucket", pmod(xxhash64(*key_cols), lit(num_buckets)))
        .mapInArrow(resolver.parcels, f"_bucket long, {_CHUNK_SCHEMA}")
        .groupBy("_bucket")
        .applyInPandasWithState(
            resolver.update,
            _CHUNK_SCHEMA,
            _CHUNK_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .mapInArrow(
            partial(_deserialize_chunks, schema=to_arrow_schema(output_schema)),
            output_schema,
        )
    )


@dataclass(frozen=True)
class _LatestRecordResolver:
    """Resolves the latest records for many keys at once within a task."""

    schema: pa.Schema
    key: tuple[str, ...]
    slot: tuple[str, ...]
    latest: int | None
    section: str | None

    def parcels(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Serialize a task's records into per-bucket chunks."""
        for batch in _coalesce_batches(self.thin_out(batches)):
            sorted_batch = batch.sort_by("_bucket")
            records = sorted_batch.select(self.schema.names).cast(self.schema)
            bucket_ids, offsets, row_counts = np.unique(
                sorted_batch["_bucket"].to_numpy(),
                return_index=True,
                return_counts=True,
            )
            chunks = [
                _serialize_chunk(records, offset, num_rows)
                for offset, num_rows in zip(offsets, row_counts)
            ]
            yield pa.record_batch(
                {"_bucket": bucket_ids, "records": pa.array(chunks, pa.binary())}
            )

    def thin_out(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Drop superseded records before the shuffle to avoid skew from heavily corrected keys."""
        for batch in batches:
            yield batch.take(self._rows(batch, _compute_group_ids(batch, self.key)))

    def update(
        self, bucket_key: tuple, input_pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Upsert incoming records into a bucket's state and emit the records of changed keys."""
        state_batches = list(pa.ipc.open_stream(state.get[0])) if state.exists else []
        records = pa.concat_batches(
            [
                *state_batches,
                *self.thin_out(_deserialize_chunks(input_pdfs, self.schema)),
            ]
        )
        key_ids = _compute_group_ids(records, self.key)
        before = np.arange(len(records)) < sum(map(len, state_batches))
        after = np.zeros_like(before)
        after[self._rows(records, key_ids)] = True
        output_mask = np.isin(key_ids, key_ids[before != after]) & (before | after)
        if self.section:
            section_ids = _compute_group_ids(records, [*self.key, self.section])
            has_null_section = (
                records[self.section].is_null().to_numpy(zero_copy_only=False)
            )
            output_mask &= (
                np.isin(section_ids, section_ids[before != after]) | has_null_section
            )
        if output_mask.any():
            state.update((_serialize_records(records.filter(after)),))
            flagged_records = records.append_column("before", before).append_column(
                "after", after
            )
            changes = flagged_records.filter(output_mask)
            offsets = range(0, len(changes), CHANGES_PER_CHUNK)
            chunks = [
                _serialize_chunk(changes, offset, CHANGES_PER_CHUNK)
                for offset in offsets
            ]
            yield pd.DataFrame({"records": chunks})

    def _rows(self, records: pa.RecordBatch, key_ids: np.ndarray) -> np.ndarray:
        """Return the row indices of the latest records, keeping the first of any duplicates."""
        sort_keys = records.select([*self.slot, "record_id"])
        sort_order = [
            ("_key", "ascending"),
            *[(name, "descending") for name in sort_keys.schema.names],
        ]
        indices = pc.sort_indices(
            sort_keys.append_column("_key", pa.array(key_ids)), sort_order
        ).to_numpy()
        is_new_key = np.diff(key_ids[indices], prepend=-1) != 0
        is_new_subkey = (
            np.diff(_compute_group_ids(records, self.slot)[indices], prepend=-1) != 0
        )
        indices = indices[is_new_key | is_new_subkey]
        if not self.latest:
            return indices
        rank_in_key = np.arange(len(indices)) - np.searchsorted(
            key_ids[indices], key_ids[indices]
        )
        return indices[rank_in_key < self.latest]


def _serialize_chunk(records: pa.RecordBatch, offset: int, num_rows: int) -> bytes:
    return records.slice(offset, num_rows).serialize().to_pybytes()


def _deserialize_chunks(
    tables: Iterable[pd.DataFrame | pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Deserialize the chunks in each table's ``records`` column into record batches."""
    chunks = (chunk for table in tables for chunk in table["records"].tolist())
    return _coalesce_batches(
        pa.ipc.read_record_batch(chunk, schema) for chunk in chunks
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce batches to roughly ``TARGET_BATCH_BYTES`` each, preserving row order."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
        if buffered_bytes >= TARGET_BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _compute_group_ids(
    records: pa.RecordBatch, group_cols: Sequence[str]
) -> np.ndarray:
    """Return an integer group ID per row based on ``group_cols``, treating nulls as equal."""
    group_ids = np.zeros(len(records), np.int64)
    for name in group_cols:
        encoded = records[name].dictionary_encode(null_encoding="encode")
        group_ids = pd.factorize(
            group_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
        )[0]
    return group_ids


def _serialize_records(records: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
        writer.write_batch(records)
    return sink.getvalue().to_pybytes()
