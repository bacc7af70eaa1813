"""DuckDB SQL for the frequent itemset queries."""

from goldpan.queries.common_sql import (
    frequent_itemsets_sql,
    tokens,
    uploaded_lines_sql,
    valid_ratings_sql,
)

_PAIRS = "SELECT 0, basket_id, item FROM basket_pairs"
_THRESHOLD = "greatest(20, (5 * {} + 999) // 1000)"
_FREQUENT_CTES = frequent_itemsets_sql(_PAIRS, _THRESHOLD.format("n_baskets"))
_N_BASKETS = (
    "(SELECT count(DISTINCT basket_id) FROM basket_pairs WHERE item IS NOT NULL)"
)


def _itemset_support_sql(itemsets: str, basket_items: str = "members") -> str:
    """Build a subquery returning ``itemset, support`` for the distinct, non-empty ``itemsets``."""
    return f"""(
        SELECT itemset, count(*) FILTER (n = len(itemset)) AS support FROM (
            SELECT itemset, basket, count(basket) AS n
            FROM (SELECT itemset, unnest(itemset) AS item FROM (SELECT DISTINCT itemset FROM {itemsets}))
            LEFT JOIN {basket_items} USING (item) GROUP BY itemset, basket)
        GROUP BY itemset)"""


BASKET_SETS = """
    SELECT basket_id, list_sort(list(DISTINCT item)) AS itemset, CAST(count(DISTINCT item) AS INTEGER) AS size,
        count(*) AS n_rows
    FROM basket_pairs WHERE basket_id IS NOT NULL AND item IS NOT NULL GROUP BY basket_id"""

FREQUENT_ITEMSETS = f"{_FREQUENT_CTES} SELECT itemset, size, support FROM frequent"

FREQUENT_ITEMS = f"""{_FREQUENT_CTES}
    SELECT item, count(*) AS support, count(*) / {_N_BASKETS} AS share,
        row_number() OVER (ORDER BY count(*) DESC, item) AS rank
    FROM common GROUP BY item"""

FREQUENT_PAIRS = f"""{frequent_itemsets_sql(_PAIRS, "40")},
    counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS n FROM common)
    SELECT a.item AS item_a, b.item AS item_b, count(*) AS support, a.n AS support_a, b.n AS support_b,
        count(*) * {_N_BASKETS} / (a.n * b.n) AS lift
    FROM counted a JOIN counted b ON a.basket = b.basket AND a.item < b.item
    GROUP BY a.item, b.item, a.n, b.n HAVING count(*) >= 40"""

FREQUENT_ITEMSETS_REPORT = f"""
    SELECT *, row_number() OVER (PARTITION BY size ORDER BY itemset) AS position FROM ({FREQUENT_ITEMSETS})"""

# Apriori pruning: a k-itemset is a candidate if all k of its (k-1)-item subsets are frequent.
_CANDIDATE_CTES = """
    candidates AS MATERIALIZED (
        SELECT list_sort(list_append(f.itemset, item)) AS itemset
        FROM frequent f JOIN (SELECT DISTINCT item FROM common) ON NOT list_contains(f.itemset, item)
        GROUP BY 1 HAVING count(*) = min(size) + 1)"""

ITEMSET_LEVELS = f"""{_FREQUENT_CTES}, {_CANDIDATE_CTES}
    SELECT CAST(len(itemset) AS INTEGER) AS size, count(*) AS n_candidates, count(support) AS n_frequent,
        CAST(coalesce(sum(support), 0) AS BIGINT) AS total_support
    FROM (SELECT itemset FROM candidates UNION SELECT [item] FROM members)
        LEFT JOIN frequent USING (itemset) GROUP BY 1"""

ITEMSET_CANDIDATES = f"""{_FREQUENT_CTES}, {_CANDIDATE_CTES}
    SELECT itemset, CAST(len(itemset) AS INTEGER) AS size, support, support >= (SELECT s FROM limits) AS is_frequent
    FROM {_itemset_support_sql("(SELECT * FROM candidates WHERE len(itemset) >= 3)")}"""

_CHUNKED_PAIRS = "SELECT CAST('0x' || md5(basket_id)[1] AS INTEGER) % 4, basket_id, item FROM basket_pairs"

CHUNK_CANDIDATES = f"""{frequent_itemsets_sql(_CHUNKED_PAIRS, f"({_THRESHOLD.format(_N_BASKETS)} + 3) // 4")}
    SELECT itemset, n_chunks, support, support >= {_THRESHOLD.format(_N_BASKETS)} AS is_frequent
    FROM (SELECT itemset, CAST(count(*) AS INTEGER) AS n_chunks FROM frequent GROUP BY itemset)
    JOIN {_itemset_support_sql("frequent")} USING (itemset)"""

WATCHED_ITEMSET_SUPPORT = f"""{_FREQUENT_CTES},
    watched AS (SELECT set_id, list_sort(list_distinct(coalesce(w.members, []))) AS itemset FROM watched_itemsets w)
    SELECT set_id, itemset, CASE WHEN len(itemset) = 0 THEN {_N_BASKETS} ELSE support END AS support
    FROM watched LEFT JOIN {_itemset_support_sql("watched")} USING (itemset)"""

ITEMSET_SUPPORT_SWEEP = f"""{frequent_itemsets_sql(_PAIRS, "greatest(20, (2 * n_baskets + 999) // 1000)")},
    thresholds AS (
        SELECT per_mille, greatest(20, (per_mille * {_N_BASKETS} + 999) // 1000) AS threshold
        FROM (VALUES (2), (5), (10), (20), (50)) v(per_mille))
    SELECT per_mille, size, threshold, count(DISTINCT itemset) AS n_itemsets, count(DISTINCT item) AS n_items
    FROM thresholds JOIN (SELECT *, unnest(itemset) AS item FROM frequent) ON support >= threshold GROUP BY ALL"""

ASSOCIATION_RULES = f"""{_FREQUENT_CTES},
    splits AS (
        SELECT [item FOR item IN itemset IF item <> consequent] AS antecedent, consequent, support
        FROM (SELECT *, unnest(itemset) AS consequent FROM frequent))
    SELECT antecedent, consequent, splits.support, splits.support / a.support AS confidence,
        splits.support / a.support / (c.support / {_N_BASKETS}) AS lift
    FROM splits JOIN frequent a ON a.itemset = antecedent JOIN frequent c ON c.itemset = [consequent]
    WHERE 2 * splits.support >= a.support"""

BASKET_SUGGESTIONS = f"""
    WITH rules AS MATERIALIZED ({ASSOCIATION_RULES}),
    held AS MATERIALIZED (SELECT DISTINCT * FROM basket_pairs WHERE basket_id IS NOT NULL),
    holders AS (
        SELECT antecedent, basket_id
        FROM (SELECT antecedent, unnest(antecedent) AS item FROM (SELECT DISTINCT antecedent FROM rules))
        JOIN held USING (item) GROUP BY antecedent, basket_id HAVING count(*) = len(antecedent))
    SELECT basket_id, consequent AS item,
        CAST(row_number() OVER (PARTITION BY basket_id ORDER BY max(confidence) DESC, consequent) AS INTEGER) AS rank,
        max(confidence) AS confidence, count(*) AS n_rules
    FROM (FROM holders JOIN rules USING (antecedent)) fired
    ANTI JOIN held ON held.basket_id = fired.basket_id AND held.item = consequent GROUP BY basket_id, consequent"""

CLOSED_ITEMSETS = f"""{_FREQUENT_CTES}
    SELECT f.itemset, f.size, f.support, count(larger.support) = 0 AS is_maximal
    FROM frequent f LEFT JOIN frequent larger ON larger.size > f.size AND list_has_all(larger.itemset, f.itemset)
    GROUP BY f.itemset, f.size, f.support HAVING count(*) FILTER (larger.support = f.support) = 0"""

_LIKED_PAIRS = f"SELECT 0, user_id, item_id FROM {valid_ratings_sql('ratings_train')} WHERE rating >= 4"

LIKED_ITEMSETS = f"{frequent_itemsets_sql(_LIKED_PAIRS, '10')} SELECT itemset, size, support FROM frequent WHERE size >= 2"

_WORD_PAIRS = f"SELECT 0, doc_id, unnest({tokens()}) FROM review_texts"

REVIEW_WORD_ITEMSETS = f"""{frequent_itemsets_sql(_WORD_PAIRS, "greatest(20, ((SELECT count(*) FROM review_texts) + 9) // 10)")}
    SELECT itemset, size, support FROM frequent"""

_BEFORE_AFTER_PAIRS = f"""
    SELECT unnest(['before', 'after']), basket_id, item FROM basket_pairs
    UNION ALL SELECT 'after', nullif(fields[1], ''), nullif(fields[2], '') FROM {uploaded_lines_sql("baskets")}"""

ITEMSET_REFRESH = f"""{frequent_itemsets_sql(_BEFORE_AFTER_PAIRS, _THRESHOLD.format("n_baskets"))}
    SELECT itemset, earlier.support AS support_before, later.support AS support_after, change
    FROM (SELECT itemset,
        CASE WHEN count(*) = 2 THEN 'stayed' WHEN min(scope) = 'after' THEN 'entered' ELSE 'left' END AS change
          FROM frequent GROUP BY itemset)
    JOIN {_itemset_support_sql("frequent", "(SELECT * FROM members WHERE scope = 'before')")} earlier USING (itemset)
    JOIN {_itemset_support_sql("frequent", "(SELECT * FROM members WHERE scope = 'after')")} later USING (itemset)"""

STREAM_FREQUENT_PAIRS = f"{FREQUENT_ITEMSETS} WHERE size <= 2"
