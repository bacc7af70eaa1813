"""Frequent itemset mining.

The input is always *pairs*: ``basket_id, item`` rows in any order. Duplicates count once and rows with a null are
ignored. An ``itemset`` is an array of items in ascending order; its ``support`` is the number of baskets containing it.
"""
