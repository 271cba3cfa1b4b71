from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cobuy.errors import OutputExistsError
from cobuy.llm import queries, token_files
from cobuy.llm.workers import get_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    compute_checksum,
    documents,
    generate_text,
    encode_text,
)
from tests.support import settings

ROWS = EDGE_CASE_ROWS + [(i * 37 % 101, generate_text(i, 2 * i)) for i in range(60)]


def write(spark, rows, output_dir):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        return token_files.write_token_files(
            documents(spark, rows, "origin", "start"),
            str(output_dir),
            get_vocabulary_path(queries.WORD_TOKENIZER),
            end_id=1,
            sequence_length=32,
            batch_sequences=4,
            file_tokens=600,
        )


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("tokens") / "a dataset"
    return dataset_dir, write(spark, ROWS, dataset_dir).orderBy("first_token").collect()


def test_documents_round_trip_in_order(spark, dataset):
    dataset_dir, manifest = dataset
    # Simulate an orphan file from a failed write attempt, which readers must ignore.
    (dataset_dir / "data" / "000000-0000-lost.arrows").write_bytes(b"half a file")
    rows = (
        token_files.read_document_digests(spark, str(dataset_dir))
        .orderBy("start")
        .collect()
    )
    encoded = [(doc_id, encode_text(text, 1)) for doc_id, text in ROWS]
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in rows
    ) == Counter((doc_id, len(ids), compute_checksum(ids)) for doc_id, ids in encoded)
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(i for i, _ in ROWS if i is not None),
    ]
    assert [row.start for row in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[
        :-1
    ].tolist()
    assert len(manifest) > 8


def test_sequences_are_zero_copy_views(dataset):
    dataset_dir, manifest = dataset
    for entry in manifest:
        path = dataset_dir / entry.file
        allocated_bytes = pa.total_allocated_bytes()
        token_file = token_files.TokenFile(path)
        sequences = [token_file[index] for index in range(len(token_file))]
        assert pa.total_allocated_bytes() <= allocated_bytes
        assert len(token_file) == entry.n_sequences
        assert all(
            ids.shape == (32,) and ids.dtype == np.uint16 for ids, _ in sequences
        )
        unmasked_ids = np.concatenate(
            [ids[mask.to_pylist()] for ids, mask in sequences]
        )
        stored_ids = [ids for _, ids in token_files.iter_documents(f"file:{path}")]
        assert unmasked_ids.tolist() == np.concatenate(stored_ids).tolist()


def test_write_raises_if_output_exists(spark, dataset):
    with pytest.raises(OutputExistsError):
        write(spark, ROWS, dataset[0])


def test_empty_input_produces_empty_dataset(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.token_file_digests(spark, str(tmp_path)).collect() == []
