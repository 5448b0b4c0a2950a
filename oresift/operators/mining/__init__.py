"""Frequent itemset mining.

The input is ``pairs``: rows with a non-null ``basket_id`` and ``item``, duplicates allowed. An optional, nullable
``segment`` column partitions the baskets into groups that are mined independently. An itemset is an ``items``
array sorted by code point, and its ``support`` is the number of baskets that contain all of its items.
"""
