"""Rating prediction: validation, means, neighbourhood models, matrix factorization and error metrics.

Unless documented otherwise, these operators expect validated ratings: ``user_id, item_id`` and a numeric ``rating``.
"""

USER, ITEM = "user_id", "item_id"
PAIR_KEY = [USER, ITEM]

# Labels for the two id columns in outputs that include both.
SIDES = {USER: "user", ITEM: "item"}


def other_side(column: str) -> str:
    if column not in SIDES:
        raise ValueError(f"Expected {USER!r} or {ITEM!r}, got {column!r}")
    return ITEM if column == USER else USER
