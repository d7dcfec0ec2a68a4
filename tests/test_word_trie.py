import tracemalloc
from itertools import product

import pyarrow as pa

from geoconflate.operators import word_trie


def test_trie_search_uses_bounded_memory_when_all_words_share_a_suffix():
    words = [
        "".join(letters) + "abcdefghij"
        for letters in product("klmnopqrstuvwx", repeat=3)
    ]
    probe_rows = [
        {"text": word, "k": 4, "letters": word[:0:-1], "is_right": False}
        for word in words[:1000]
    ]
    trie_rows = [
        {"text": word, "k": 0, "letters": word[::-1], "is_right": True}
        for word in words
    ]
    tile = pa.Table.from_pylist(
        [{"scope": "", "tile": 0, "at": 13, **row} for row in probe_rows + trie_rows]
    )
    tile = tile.sort_by([("is_right", "ascending"), ("letters", "ascending")])
    tracemalloc.start()
    try:
        batch_sizes = [len(batch) for batch in word_trie._search_trie(tile)]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sum(batch_sizes) == len(probe_rows) * len(trie_rows)
    assert peak_bytes < 50 * 1024**2 and max(batch_sizes) < 100_000
