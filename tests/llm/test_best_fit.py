"""Best-fit packing against the rule applied piece by piece."""

import os
import random
import zlib

import numpy as np

from tickwise.llm import best_fit, packing, word_ids


def sequences_by_piece(lengths, capacity):
    """Rooms after best fit, longest pieces first, one piece at a time."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=lambda i: rooms[i])] -= length
        else:
            rooms.append(capacity - length)
    return sorted(rooms)


def test_plan_equals_best_fit_by_piece():
    random.seed(1)
    assert best_fit.plan_best_fit({}) == []
    for _ in range(60):
        capacity = random.choice([7, 30, 100])
        lengths = [min(capacity, 1 + int(random.expovariate(3 / capacity))) for _ in range(random.randint(1, 300))]
        histogram = {length: lengths.count(length) for length in set(lengths)}
        used, slots = {}, set()
        plan = best_fit.plan_best_fit(histogram, capacity)
        for length, n in histogram.items():
            rows = [p for p in plan if p[0] == length]
            for rank in range(n):
                _, first_rank, each, sequence, offset = [p for p in rows if p[1] <= rank][-1]
                sequence += (rank - first_rank) // each
                offset += (rank - first_rank) % each * length
                slots |= {(sequence, offset + k) for k in range(length)}
                used[sequence] = used.get(sequence, 0) + length
        assert len(slots) == sum(lengths)
        assert all((sequence, k) in slots for sequence, size in used.items() for k in range(size))
        assert sorted(capacity - size for size in used.values()) == sequences_by_piece(lengths, capacity)


def test_documents_stay_whole_unless_longer_than_a_sequence(make_docs, no_docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        tokenizer = word_ids.word_tokenizer(file.read())
    random.seed(2)
    texts = ["cat dog " * random.choice([0, 1, 40, 300, 900, 1023, 1024, 2500]) for _ in range(150)] + [None, ""]
    packed = packing.fingerprint(best_fit.pack_documents(make_docs([*enumerate(texts), (0, texts[0])]))).toPandas()
    for doc_id, own in packed[packed.doc_id > 0].groupby("doc_id"):
        own = own.sort_values("piece")
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert own.piece.tolist() == list(range(-(-len(ids) // 2048))) and own.start.tolist() == [2048 * p for p in own.piece]
        assert own.length.sum() == len(ids)
        for row in own.itertuples():
            assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length].tobytes())
    assert (packed.doc_id == 0).sum() % 2 == 0
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() <= 2048
    assert packed.sequence_id.nunique() == len(sequences_by_piece(packed.length.tolist(), 2048))
    assert best_fit.pack_documents(no_docs).count() == 0
