"""Operators that prepare a text corpus for language model training.

    toxicity          toxic passage detection using maximum-scoring segments
    simhash           near-duplicate clustering using pigeonhole blocking
    decontamination   benchmark overlap detection using suffix arrays
    secret_scan       credential detection using patterns and token efficiency
    licenses          license notice detection using seeds and bounded-error matching
    language          language identification using bit-sliced Bloom filters
    main_text         main content extraction from web pages using a conditional random field
    neighbours        nearest-neighbour search using a k-means tree
    packing           fixed-length sequence packing using a configuration linear program
    sharding          byte-balanced sharding using histogram sort

`queries` applies each operator to the source tables, and `python -m headgate.llm` writes the resulting reports.
Nothing else in the library imports this package.
"""

from pyspark import cloudpickle

import headgate

# Pickle this library by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(headgate)
