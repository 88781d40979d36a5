import random

import numpy as np
from llm_rows import rows
from tokenizers import Tokenizer

from adega.llm.curve_packing import hilbert_keys, pack_along_curve
from adega.llm.token_files import TokenFile, read_token_files, write_token_files
from adega.llm.tokens import text_encoder


def plain_ids(tokenizer, text):
    found = text_encoder(tokenizer).tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*found, 0], "<u4")


def test_pieces_give_the_ids_of_whole_texts(tokenizer):
    encoder = text_encoder(tokenizer)
    parts = ["a", "the", " ", "  ", "\n", "\r", "\t", ".", "'s", "'", "1", "é", "字", "\xa0", "\x1c", "\x85", "<|endoftext|>", "\n\n", "\x00", "😀"]
    draw = random.Random(4)
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 14))) for _ in range(5000)] + ["x" * 3000]
    want = [np.array(x.ids, encoder.dtype).tobytes() for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert list(encoder.encode(texts)) == want
    assert np.frombuffer(next(encoder.encode(["a <|endoftext|>"])), encoder.dtype).tolist() == Tokenizer.from_str(tokenizer).encode("a <|endoftext|>", add_special_tokens=False).ids


def test_token_files_hold_every_document(spark, tmp_path, odd_texts, tokenizer):
    write_token_files(rows(spark, odd_texts), str(tmp_path / "ids"), tokenizer, length=16)
    got = sorted(read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r["start"])
    want = sorted(odd_texts, key=lambda r: (r[0] is not None, r[0], r[1] or ""))
    start = 0
    for row, (doc_id, text) in zip(got, want, strict=True):
        ids = plain_ids(tokenizer, text)
        assert (row["doc_id"], row["start"], row["n_tokens"], bytes(row["ids"])) == (doc_id, start, len(ids), ids.tobytes())
        start += len(ids)


def test_a_sequence_is_found_by_its_number(spark, tmp_path, tokenizer):
    write_token_files(rows(spark, [(1, "a b c d e f g")]).coalesce(1), str(tmp_path / "ids"), tokenizer, length=5)
    (name,) = [r["file"] for r in spark.read.parquet(str(tmp_path / "ids" / "files")).where("n_docs > 0").collect()]
    ids, mask = TokenFile(str(tmp_path / "ids" / f"{name}.arrow")).sequence(1)
    assert ids.tolist()[:3] == plain_ids(tokenizer, "a b c d e f g")[5:].tolist()
    assert mask.to_pylist() == [True, True, True, False, False]


def test_no_documents_make_no_tokens(spark, tmp_path, tokenizer):
    write_token_files(rows(spark, []), str(tmp_path / "ids"), tokenizer)
    assert read_token_files(spark, str(tmp_path / "ids")).count() == 0
    assert pack_along_curve(rows(spark, []), tokenizer).count() == 0


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(grid, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_keeps_every_id_once(spark, odd_texts, tokenizer):
    pieces = pack_along_curve(rows(spark, odd_texts), tokenizer, length=64).toPandas()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert sequence["length"].sum() <= 64
    texts = dict(odd_texts)
    for doc_id in (1, 3, 6, 9, 10):
        own = pieces[pieces["doc_id"] == doc_id].sort_values("start")
        assert b"".join(map(bytes, own["ids"])) == plain_ids(tokenizer, texts[doc_id]).tobytes()
    assert pieces["length"].sum() == sum(len(plain_ids(tokenizer, t)) for _, t in odd_texts)
