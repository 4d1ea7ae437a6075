import gc
import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from plantwatch.llm.packing import pack_documents, spread

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_differencing_uses_each_item_once_and_balances():
    sizes = np.random.default_rng(1).integers(1, 400, 300).tolist()
    windows = spread(sizes, 12)
    assert sorted(i for w in windows for i in w) == list(range(300))
    sums = [sum(sizes[i] for i in w) for w in windows]
    assert max(sums) - min(sums) <= 4


def test_pieces_restore_every_document_and_fill_sequences(spark):
    texts = [None, "", "  two  words\n\there ", "É<|endoftext|> x", "A<|ENDOFTEXT|> X", "it's. It'S, so.) a., B.. 'S. x.\ny, e\u0301. 12.5, c.", "\u0301a\u00a0B. \x1cc", "again again " * 9000, *(f"Text no. {i} " * (i % 97) for i in range(400))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int").coalesce(2)
    tokenizer = Tokenizer.from_file(FILE)
    found, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(docs, FILE).collect():
        found[row["doc_id"]].append((row["start"], np.frombuffer(row["ids"], "<u4").tolist(), row["doc_tokens"]))
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for i, text in enumerate(texts):
        ids = [x for _, part, _ in sorted(found[i]) for x in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert {n for *_, n in found[i]} == {len(ids)}
    total = 0
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end and length > 0
            end += length
        assert end <= 4096
        total += end
    assert len(sequences) <= total // 4096 + 3
    assert pack_documents(docs.limit(0), FILE).count() == 0


def test_workers_keep_no_vocabulary_after_their_task(spark):
    docs = spark.range(8, numPartitions=4).selectExpr("id as doc_id", "'some text' as text")
    assert pack_documents(docs, FILE).count() == 8

    def kept(batches):
        for batch in batches:
            gc.collect()
            n = sum(type(x).__name__ == "Vocabulary" for x in gc.get_objects())
            yield pa.RecordBatch.from_pydict({"n": [n] * batch.num_rows})

    assert {r["n"] for r in spark.range(8, numPartitions=4).mapInArrow(kept, "n long").collect()} == {0}
