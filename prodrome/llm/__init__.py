"""Prepare a text corpus for training language models.

``quality``            scores documents with an attention-based classifier over their passages
``exact_dedup``        finds exact duplicates using an extendible hash index
``jaccard_join``       finds near duplicates using an LSH forest over word shingles
``substring_dedup``    removes paragraphs and passages that also appear in an earlier document
``decontamination``    finds benchmark items in documents, within a maximum edit distance
``pseudo_likelihood``  scores documents with a masked language model trained on the corpus
``pii``                detects and redacts personally identifiable information
``licenses``           detects licence notices
``url_filter``         filters URLs by host and path rules
``bpe``                encodes and decodes texts with a byte-level BPE vocabulary
``queries``            runs each operator on a data directory with default settings; see ``python -m prodrome.llm``

Documents are a DataFrame with an integer ``doc_id`` and a ``text`` column. Every operator treats null text
as empty, processes texts without truncation, and returns an empty result for empty input.
Other columns are ignored regardless of their names; filtering functions pass them through unchanged.
"""

from pyspark import cloudpickle

import prodrome

# Pickle task functions and their helpers by value, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(prodrome)
