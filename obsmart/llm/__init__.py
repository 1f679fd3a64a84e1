"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and, at its
end, the ready-to-run job that applies it to the tables of a folder:

* ``fingerprints`` -- packed one-permutation MinHash fingerprints.
* ``language`` -- language identification with error-correcting output codes.
* ``mixing`` -- sampling towards target shares by iterative proportional fitting.
* ``warc`` -- writing web archives and reading them back by their record chain.
* ``exact_dedup`` -- exact duplicates with a heavy-hitter split.
* ``near_dedup`` -- near duplicates by an exact n-gram Jaccard join.
* ``quality`` -- quality scores from supervised subword embeddings.
* ``training_order`` -- token sequences written in a keyed training order.
* ``bpe`` -- byte-pair encoding and decoding.
* ``sharding`` -- a uniform shuffle into shards of exact size.
* ``conversations`` -- the cheapest repair of damaged conversations.
* ``manifest`` -- a Merkle manifest with a proof for every row.
* ``sentence_pieces`` -- SentencePiece encoding and decoding.
"""
