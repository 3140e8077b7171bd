"""SentencePiece encoding against the library itself, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import os

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from tarmac.llm import pieces

TEXTS = [
    None, "", " ", "  two  spaces ", "plain words", "tab\tand\nline", "▁ already ▁▁there", "héllo wörld ﬁn Ａ① ", "名前 😀👍🏽 \x07",
    "<s> </s> <unk> <0x41>", "a" * 3000, "no-break space 　 wide", "é combined", "x " * 2000, "مرحبا بالعالم", "plain words",
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(spark, path):
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(TEXTS)], "doc_id long, text string, ids int")
    table = pieces.decoded(pieces.encoded(docs, path), path)
    got = {r.doc_id: r for r in table.collect()}
    assert len(got) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        assert got[k].ids == library.encode(text or "")
        assert got[k].decoded == library.decode(got[k].ids)
    assert pieces.encoded(docs.where("false"), path).count() == 0
    assert pieces.decoded(spark.createDataFrame([(None,)], "ids array<int>"), path).first().decoded is None


def test_places_cut_the_source_into_its_pieces(path):
    model = pieces.model(path)
    for text in filter(None, TEXTS):
        raw, [(ids, ends)] = text.encode(), model.encode([text])
        parts = [raw[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]
        assert b"".join(parts) == raw
        for part, piece in list(zip(parts, model.whole.id_to_piece(ids.tolist())))[1:]:
            if piece not in model.bytes:
                assert part.decode().replace(" ", pieces.SPACE) == piece


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf", "identity"])
def test_normalisation_equals_the_library(rule):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    spec = sentencepiece_model_pb2.NormalizerSpec.FromString(library.serialized_normalizer_spec())
    own = pieces.Normaliser(spec)
    for text in filter(None, TEXTS):
        normal, places = own(text)
        want, at = library.normalize(text, with_offsets=True)
        assert normal == want
        starts = [0]
        for c in normal:
            starts.append(starts[-1] + len(c.encode()))
        assert [len(text.encode()[: places[s]].decode("utf-8", "ignore")) for s in starts[:-1]] == list(at)[: len(normal)]


def test_digests_of_whole_documents(spark, data_root, path):
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    folder = str(data_root / "sf0.001")
    got = {r.doc_id: r for r in pieces.piece_digests(spark, folder).collect()}
    for row in spark.read.parquet(f"{folder}/documents.parquet").collect():
        ids = library.encode(row.text or "")
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert tuple(got[row.doc_id]) == (row.doc_id, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)))
