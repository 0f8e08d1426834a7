"""Text corpus preparation for language-model training. Nothing else in the library depends on it.

Each operator takes and returns DataFrames; ``queries`` applies them to a folder of tables.

=================  ===========================================================================
``language``       identifies languages with a string-kernel classifier
``minhash``        clusters near-duplicate texts with an inverted index of MinHash signatures
``passages``       deduplicates passages using content-defined chunking
``mixing``         samples documents to target proportions by iterative proportional fitting
``packing``        packs tokenized documents into training sequences by local search
``winnowing``      fingerprints texts and locates passages shared between pairs of texts
``neighbours``     clusters near-duplicate embeddings by NN-descent
``licenses``       detects license notices by conditional compression
``chat``           repairs the role order of conversations and renders them
``structure``      drops invalid turns and repairs conversations by run-length dynamic programming
``divergence``     compares term distributions across the sources of each language
``token_files``    writes token ids as seekable Zstandard files with random access to documents
``warc``           writes WARC files and reads them, tolerating corruption
``fixity``         locates corruption in replicas of such files with Merkle trees
=================  ===========================================================================
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
