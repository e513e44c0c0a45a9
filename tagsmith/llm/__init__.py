"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface and, beside it,
the query that applies it to a folder of tables.  Nothing else in the library
imports this subpackage.

- ``topk_search``: exact nearest vectors by a threshold algorithm.
- ``personal_data``: spans of personal data, validated and scored.
- ``token_files``: token ids in patched frame-of-reference blocks.
- ``token_counts``: totals for every context limit from a length histogram.
- ``toxicity``: boosted trees over text features, calibrated.
- ``decontamination``: benchmark passages found through templates.
- ``near_duplicates``: near copies grouped through signature postings.
- ``quotations``: conversations rebuilt from quoted messages.
- ``sharding``: a hash ring with bounded loads.
- ``mixing``: sources mixed to target weights.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
