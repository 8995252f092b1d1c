"""Operators that prepare text corpora for training language models.

* ``byte_bpe``        - byte-level BPE encoding and decoding over a global word table.
* ``simhash``         - near-duplicate documents by fingerprints a few bits apart.
* ``embedding_dups``  - near-duplicate vectors through a pivot-permutation index.
* ``mixing``          - repeats documents so that sources reach their target weights.
* ``personal_data``   - finds personal data with weakly supervised labelers.
* ``quality``         - text statistics and a likelihood-ratio quality verdict.
* ``line_dedup``      - drops lines that many documents share.
* ``secret_scan``     - finds credentials with one automaton for all rules.
* ``language_id``     - labels the language of words and documents.
* ``token_files``     - flat token-id files with document offsets.
* ``merkle``          - Merkle trees over the rows of a dataset, with a proof for every row.
* ``source_audit``    - how the sources of each language differ in their words.
* ``piece_bpe``       - SentencePiece encoding and decoding by prefix tables.
* ``components``      - connected components of a link table.
* ``jobs``            - each of these over the tables of a folder.

Every operator reads only the columns it names, so tables may carry any others.
"""

import sys

from pyspark import cloudpickle

# Functions of this package run inside tasks. They are sent along with their job, so
# executors need the packages they use but not this one.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
