"""Operators that prepare text and embeddings for training language models.

Text operators take a DataFrame with ``doc_id`` and ``text``; search operators take ``vec_id`` and
``embedding``. Additional columns are allowed and may have any name.
"""

from gleanery.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
