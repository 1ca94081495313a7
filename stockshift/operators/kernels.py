"""NumPy kernels run inside grouped Spark tasks (one product and store group per call).

Each kernel receives one pandas frame that Spark has already partitioned and
shuffled; nothing here touches Spark or sees more than one group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

GREEDY_OUT = [
    "product_id",
    "from_store_id",
    "to_store_id",
    "excess_units",
    "needed_units",
    "distance_km",
    "unit_cost",
    "units",
]

# The greedy order: largest need first, then receiver id, nearest donor (unknown
# distance last), largest excess, donor id.
GREEDY_ORDER = ["needed_units", "to_store_id", "distance_km", "excess_units", "from_store_id"]
GREEDY_ASCENDING = [False, True, True, False, True]


def greedy_scan(pdf: pd.DataFrame) -> pd.DataFrame:
    """Walks one group's candidates in the greedy order, shipping min(remaining need, remaining excess).

    Candidates arrive for one product and one lane-connected store group, so
    after sorting, the rows of a receiver are contiguous. Each receiver's
    donors are handled in one vectorised step: the first donors in order fill
    the need from their remaining excess, the one that crosses the need ships
    the rest.
    """
    if pdf.empty:
        return pdf.assign(units=pd.Series(dtype="int64"))[GREEDY_OUT]
    pdf = pdf.sort_values(GREEDY_ORDER, ascending=GREEDY_ASCENDING, na_position="last", kind="stable")
    pdf = pdf.reset_index(drop=True)
    receivers = pdf["to_store_id"].to_numpy()
    donor_codes, donor_ids = pd.factorize(pdf["from_store_id"].to_numpy())
    remaining = np.zeros(len(donor_ids), dtype=np.int64)
    remaining[donor_codes] = pdf["excess_units"].to_numpy(dtype=np.int64)
    needs = pdf["needed_units"].to_numpy(dtype=np.int64)
    starts = np.flatnonzero(np.r_[True, receivers[1:] != receivers[:-1]])
    ends = np.r_[starts[1:], len(receivers)]
    shipped = np.zeros(len(receivers), dtype=np.int64)
    for s, e in zip(starts, ends):
        codes = donor_codes[s:e]
        avail = np.maximum(remaining[codes], 0)
        before = np.cumsum(avail) - avail
        units = np.clip(needs[s] - before, 0, avail)
        shipped[s:e] = units
        remaining[codes] -= units
    out = pdf.assign(units=shipped)
    return out[out["units"] > 0][GREEDY_OUT]


def greedy_walk(items: pd.DataFrame, lanes: pd.DataFrame) -> pd.DataFrame:
    """``greedy_scan`` for many products of one store group, from their items and the group's lanes.

    An item is a store's ``excess_units`` or ``needed_units`` of a product. A lane
    serves a product unless it costs its ``buying_cost`` or more.
    """
    origins, targets = lanes["from_store_id"].to_numpy(), lanes["to_store_id"].to_numpy()
    stores = np.unique(np.concatenate([origins, targets]))
    order = np.argsort(targets, kind="stable")
    origin = np.searchsorted(stores, origins[order])
    starts = np.searchsorted(targets[order], stores, "left")
    ends = np.searchsorted(targets[order], stores, "right")
    distance = lanes["distance_km"].to_numpy(dtype=float)[order]
    far = np.where(np.isnan(distance), np.inf, distance)
    cost = lanes["unit_cost"].to_numpy(dtype=float)[order]
    found = []
    for product, rows in items[items["store_id"].isin(stores)].groupby("product_id"):
        at = np.searchsorted(stores, rows["store_id"].to_numpy())
        given, wanted = rows["excess_units"].to_numpy(dtype=np.int64), rows["needed_units"].to_numpy(dtype=np.int64)
        excess = np.zeros(len(stores), dtype=np.int64)
        excess[at[given > 0]] = given[given > 0]
        left, supply = excess.copy(), int(excess.sum())
        limit = float(rows["buying_cost"].iloc[0])
        needs, receivers = wanted[wanted > 0], at[wanted > 0]
        for i in np.lexsort((receivers, -needs)):
            if supply == 0:
                break
            incoming = slice(starts[receivers[i]], ends[receivers[i]])
            open_lanes = left[origin[incoming]] > 0
            if not np.isnan(limit):
                open_lanes &= cost[incoming] < limit
            lane = np.flatnonzero(open_lanes) + incoming.start
            donor = origin[lane]
            nearest = np.lexsort((donor, -excess[donor], far[lane]))
            lane, donor = lane[nearest], donor[nearest]
            reached = np.cumsum(left[donor])
            # The donor that crosses the need ships the rest of it.
            last = np.searchsorted(reached, needs[i]) + 1
            lane, donor = lane[:last], donor[:last]
            units = np.minimum(left[donor], needs[i] - (reached[:last] - left[donor]))
            left[donor] -= units
            supply -= int(units.sum())
            found.append((np.full(len(lane), product), stores[donor], np.full(len(lane), stores[receivers[i]]), excess[donor],
                          np.full(len(lane), needs[i]), distance[lane], cost[lane], units))
    if not found:
        return pd.DataFrame(columns=GREEDY_OUT)
    return pd.DataFrame(dict(zip(GREEDY_OUT, map(np.concatenate, zip(*found)))))


REPAIR_OUT = ["request_id", "plan_name", "product_id", "seq", "from_store_id", "to_store_id", "units"]


def capacity_repair(pdf: pd.DataFrame) -> pd.DataFrame:
    """Caps each request of one plan and product by the remaining excess and need.

    Requests are taken in ``(seq, request_id)`` order; a self-transfer is
    dropped; units become min(requested, donor excess left, receiver need left)
    and rows that end up with no units are dropped.
    """
    if pdf.empty:
        return pdf[REPAIR_OUT]
    pdf = pdf.sort_values(["seq", "request_id"], kind="stable").reset_index(drop=True)
    excess_left: dict[int, int] = {}
    need_left: dict[int, int] = {}
    kept = np.zeros(len(pdf), dtype=np.int64)
    frm = pdf["from_store_id"].to_numpy()
    to = pdf["to_store_id"].to_numpy()
    req = pdf["units"].to_numpy(dtype=np.int64)
    exc = pdf["donor_excess"].to_numpy(dtype=np.int64)
    need = pdf["receiver_need"].to_numpy(dtype=np.int64)
    for i in range(len(pdf)):
        f, t = int(frm[i]), int(to[i])
        if f == t:
            continue
        e = excess_left.setdefault(f, int(exc[i]))
        n = need_left.setdefault(t, int(need[i]))
        u = min(int(req[i]), e, n)
        if u > 0:
            kept[i] = u
            excess_left[f] = e - u
            need_left[t] = n - u
    out = pdf.assign(units=kept)
    return out[out["units"] > 0][REPAIR_OUT]
