import random

from parcelcast.llm.token_counts import END, WORD, PieceCounter, entry_symbols, piece_count, read_vocabulary


def greedy(word, entries):
    symbols, at, pieces = (*word, END), 0, 0
    while at < len(symbols):
        size = next((n for n in range(len(symbols) - at, 0, -1) if symbols[at : at + n] in entries), 0)
        if not size:
            return 1
        at, pieces = at + size, pieces + 1
    return pieces


def test_counts_equal_longest_match_first():
    draw = random.Random(1)
    for _ in range(200):
        entries = {tuple(draw.choice(b"abc") for _ in range(draw.randrange(1, 6))) + draw.choice([(), (END,)]) for _ in range(12)}
        counter = PieceCounter(sorted(entries))
        for _ in range(40):
            word = bytes(draw.choice(b"abc") for _ in range(draw.randrange(1, 12)))
            assert counter.count(word) == greedy(word, entries)


def test_documents(spark):
    entries = read_vocabulary()
    texts = ["Hello, wonderful world! It's 1984", None, "", " \n", "é 你好 🙂 naïveté", "x" * 300, "Hello, wonderful world! It's 1984"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, n_tokens string")
    found = [r[0] for r in docs.select(piece_count(docs["text"], entries)).collect()]
    known = set(entries)
    assert found == [sum(greedy(w.encode(), known) for w in WORD.findall((t or "").lower())) for t in texts]
    assert docs.limit(0).select(piece_count(docs["text"], entries)).count() == 0


def test_byte_alphabet():
    assert entry_symbols("Ġa</w>") == (0x20, 0x61, END)
