"""Round-trip tests for token files, checked against the tokenizer's output for whole texts."""

import os
import random
import shutil
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfmark.llm import encoding
from shelfmark.llm.corpus import TOKENIZER_FILE, token_file_index
from shelfmark.llm.token_files import (
    TokenFile,
    list_token_files,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import (
    read_test_rows,
    generate_text,
    create_text_df,
    with_clashing_columns,
)
from tests.support import assert_rows, create_df, get_test_data_dir


def vocabulary(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_full_texts(texts, name=TOKENIZER_FILE):
    encodings = Tokenizer.from_file(vocabulary(name)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoded.ids for encoded in encodings]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_PIECES", 100)
    rng = random.Random(1)
    fragments = [
        *"   \n\n\t\r\x0b\x1c\x85\xa0\u2003\u3000..,,'!a1éè工😀\0\ufeff",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    encoder = encoding.encoder_for(Path(vocabulary(name)).read_text())
    for _ in range(3):
        texts = [
            None,
            *(
                "".join(rng.choices(fragments, k=rng.randrange(14)))
                for _ in range(3000)
            ),
        ]
        ids, counts = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [
            part.tolist() for part in np.split(ids, counts.cumsum()[:-1])
        ] == encode_full_texts(texts, name)


def test_index_has_expected_offsets_lengths_and_checksums(spark):
    documents = sorted(
        (row["doc_id"], row["text"]) for row in read_test_rows("documents")
    )
    ids = [
        np.array([*token_ids, 0], "<u4")
        for token_ids in encode_full_texts([text for _, text in documents])
    ]
    expected = zip(
        dict(documents),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert_rows(token_file_index(spark, get_test_data_dir("sf0.01")), expected)


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 2,
        }
    )
    rng = random.Random(2)
    output_dir = str(tmp_path / "tokens [1] 100%")
    rows = [
        (None, "no id"),
        (-5, None),
        (1, ""),
        (2, "!!a!"),
        (2, "!!a!"),
        (3, generate_text(rng, 200_000)),
    ]
    rows += [(n, generate_text(rng, 30, "cc")) for n in range(4, 60)]
    docs_df = with_clashing_columns(
        create_df(spark, "doc_id BIGINT, text STRING", rows[::-1])
    )
    write_token_files(
        docs_df, output_dir, vocabulary(), sequence_length=16, tokens_per_file=500
    )

    expected = [[*ids, 0] for ids in encode_full_texts([text for _, text in rows])]
    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert [(row.doc_id, row.ids) for row in actual] == list(
        zip((doc_id for doc_id, _ in rows), expected)
    )
    assert [row.start for row in actual] == list(
        accumulate(map(len, expected), initial=0)
    )[:-1]

    file_entries = list_token_files(spark, output_dir).orderBy("start").collect()
    token_stream = []
    assert len(file_entries) > 2
    for entry in file_entries:
        sequences = list(TokenFile(entry.uri))
        assert len(sequences) == entry.n_sequences and {
            len(ids) for ids, _ in sequences
        } == {16}
        token_stream += [
            token for ids, mask in sequences for token in ids.filter(mask).to_pylist()
        ]
    assert token_stream == [token for ids in expected for token in ids]


def test_sequence_reads_are_zero_copy(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        create_text_df(spark, ["a b " * 9000]),
        output_dir,
        vocabulary(),
        sequence_length=32,
    )
    token_file = TokenFile(list_token_files(spark, output_dir).first().uri)
    allocated_bytes = pa.total_allocated_bytes()
    ids, mask = token_file[400]
    assert pa.total_allocated_bytes() == allocated_bytes
    assert ids.to_numpy(zero_copy_only=True).dtype == np.uint16 and all(
        mask.to_pylist()
    )


def test_ignores_orphaned_task_files_and_refuses_to_overwrite_output(spark, tmp_path):
    output_dir = tmp_path / "tokens"
    docs_df = create_text_df(spark, ["a"])
    write_token_files(docs_df, str(output_dir), vocabulary())
    shutil.copy(next(output_dir.glob("*.arrow")), output_dir / "00000-0000-lost.arrow")
    assert read_token_files(spark, str(output_dir)).count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), vocabulary())


def test_handles_empty_input(spark, tmp_path):
    write_token_files(
        create_text_df(spark, []), output_dir := str(tmp_path / "tokens"), vocabulary()
    )
    assert read_token_files(spark, output_dir).isEmpty()
