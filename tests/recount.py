"""The search tables recounted in plain Python, row by row, to compare the jobs with."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from functools import cached_property
from zoneinfo import ZoneInfo, available_timezones

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

CUTOVER = dt.date(2023, 11, 1)
# What the three patterns %store_sugg%, %bounced% and %addon% match; an underscore stands for any character.
DROPPED_TYPES = re.compile("store.sugg|bounced|addon", re.DOTALL)
SEARCH_FEATURES = {"Autocomplete", "Core Search", "Cuisine Filter", "Vertical Search"}
GEOGRAPHY = ("platform", "district_name", "submarket_name", "region_name")


def joined(*parts) -> str | None:
    return None if None in parts else "".join(map(str, parts))


def is_zero(row: dict) -> bool:
    return not row["num_store_results"]


def distinct(values) -> int:
    return len({v for v in values if v is not None})


def total(values) -> int | None:
    """Sum of the different values; None without any."""
    found = {v for v in values if v is not None}
    return sum(found) if found else None


def same_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Both hold the same bag of rows."""
    found = Counter(tuple(r) for r in df.collect())
    wanted = Counter(expected)
    assert not (found - wanted) and not (wanted - found), (list((found - wanted).items())[:3], list((wanted - found).items())[:3])


class Recount:
    """Rows derived from the input tables; ``folder`` may be left out if all tables are given."""

    since = CUTOVER

    def __init__(self, folder: str | None = None, **tables: list[dict]):
        self.folder, self.tables = folder, tables

    def rows(self, name: str) -> list[dict]:
        if name not in self.tables:
            self.tables[name] = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return self.tables[name]

    @cached_property
    def kept(self) -> list[dict]:
        """Raw searches that pass the filters."""
        return [r for r in self.rows("search_events") if r["search_event_start_timestamp"].date() >= self.since and r["experience"] == "main"
                and r["search_type"] is not None and not DROPPED_TYPES.search(r["search_type"])]

    @cached_property
    def base(self) -> list[dict]:
        names = {d["district_id"]: d["district_name"] for d in self.rows("districts")}
        out = []
        for r in self.kept:
            kind = r["search_type"]
            term = next((r[c] for c in ("parent_term", "search_query", "search_term") if r[c] is not None), None)
            out.append({
                "search_term": None if term is None else term.strip(" ").lower(),
                "search_type": "store_search" if kind == "core_search" else "cuisine_filter" if r["suggestion_type"] == "cuisine_filter" else kind,
                "search_id": joined(r["session_id"], r["search_term"], r["device_id"]),
                "search_event_start_timestamp": r["search_event_start_timestamp"], "device_id": r["device_id"], "session_id": r["session_id"],
                "is_search_converted": r["is_search_converted"], "first_converted_position": r["first_converted_vertical_position"],
                "is_search_clicked": r["is_search_clicked"], "first_clicked_position": r["first_clicked_card_vertical_position"],
                "num_store_results": r["num_results_on_submission"], "platform": r["platform"], "district_name": names.get(r["district_id"]),
                "origin": r["search_origin"], **{c: r[c] for c in ("country_name", "submarket_name", "region_name", "experience", "is_user_id_null", "search_date")},
            })
        return out

    @cached_property
    def checkouts(self) -> list[dict]:
        """Completed checkouts credited to search."""
        return [r for r in self.completed if r["product_feature"] in SEARCH_FEATURES]

    @cached_property
    def completed(self) -> list[dict]:
        """Completed checkouts with local day and order id."""
        kept = []
        for r in self.rows("attributions"):
            local = r["conversion_event_time"].replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("America/Los_Angeles")).date()
            if r["conversion_event_label"] != "checkout_success" or local < self.since:
                continue
            try:
                payload = json.loads(r["conversion_event_properties"] or "")
            except ValueError:
                payload = None
            kept.append(r | {"event_date": local, "order_uuid": payload.get("order_uuid") if isinstance(payload, dict) else None})
        return kept

    @cached_property
    def vertical_store_ids(self) -> set:
        return {s["store_id"] for s in self.rows("vertical_stores") if s["business_line"] not in (None, "Packages", "Cannabis")}

    def device_days(self) -> tuple[dict, dict]:
        """Searches and checkouts by device and day."""
        searches, checkouts = defaultdict(list), defaultdict(list)
        for r in self.base:
            searches[r["device_id"], r["search_event_start_timestamp"].date()].append(r)
        for r in self.checkouts:
            checkouts[r["device_id"], r["event_date"]].append(r)
        return searches, checkouts

    def visits(self) -> dict:
        """Visiting devices per group of the usage funnel."""
        groups = defaultdict(set)
        for v in self.rows("visitors"):
            if v["event_date"] >= CUTOVER:
                groups[v["event_date"], *(v[c] for c in GEOGRAPHY)].add(v["device_id"])
        return groups

    def usage(self) -> list[tuple]:
        """Live rows of the usage funnel."""
        searches, checkouts = self.device_days()
        return self.funnel(lambda device, day, market: (searches.get((device, day), ()), checkouts.get((device, day), ())))

    def local_usage(self) -> list[tuple]:
        """Live rows of the usage funnel on the visitors' local days."""
        every = Recount(self.folder, **self.tables)
        every.since = dt.date.min
        zones = {z["submarket_name"]: z["time_zone"] for z in self.rows("submarket_time_zones") if z["time_zone"] in available_timezones()}
        searches, checkouts = defaultdict(list), defaultdict(list)
        for r in every.base:
            searches[r["device_id"]].append((r["search_event_start_timestamp"], r))
        for r in every.checkouts:
            checkouts[r["device_id"]].append((r["conversion_event_time"], r))

        def active(device: str, day: dt.date, market: str | None) -> tuple[list, list]:
            zone = ZoneInfo(zones.get(market, "America/Los_Angeles"))
            return tuple([r for at, r in rows[device] if at.replace(tzinfo=dt.timezone.utc).astimezone(zone).date() == day] for rows in (searches, checkouts))

        return self.funnel(active)

    def funnel(self, active) -> list[tuple]:
        """Usage measures; ``active`` gives the searches and checkouts of a device, day and submarket."""
        out = []
        for (day, *names), devices in self.visits().items():
            both = [active(d, day, names[2]) for d in devices]
            found, orders = ([r for rows in both for r in rows[side]] for side in (0, 1))
            clicked, converted = ([r for r in found if r[f"is_search_{c}"] == 1] for c in ("clicked", "converted"))
            out.append((
                day, *names, len(devices), distinct(r["device_id"] for r in found), distinct(r["search_id"] for r in found),
                distinct(r["search_id"] for r in clicked), distinct(r["search_id"] for r in converted),
                distinct(r["search_id"] for r in found if r["search_type"] == "store_search" and is_zero(r)),
                total(r["first_clicked_position"] for r in clicked), total(r["first_converted_position"] for r in converted),
                distinct(r["device_id"] for r in orders),
                distinct(joined(r["conversion_event_session_id"], r["device_id"], r["store_id"]) for r in orders if r["store_id"] in self.vertical_store_ids)))
        return out

    @cached_property
    def sessions(self) -> dict:
        """Distinct search ids per term."""
        ids = defaultdict(set)
        for r in self.base:
            ids[r["search_term"]].add(r["search_id"])
        return {term: distinct(found) for term, found in ids.items()}

    @cached_property
    def buckets(self) -> dict:
        """Volume bucket per term."""
        volume = sum(self.sessions.values())
        out = {}
        for term, own in self.sessions.items():
            running = sum(n for n in self.sessions.values() if n >= own)
            share = Fraction(running, volume) if volume else 0
            out[term] = next((name for name, cut in (("head", "0.57"), ("torso", "0.80"), ("tail", "0.90")) if share <= Fraction(cut)), "long tail")
        return out

    def dashboard(self) -> list[tuple]:
        """Live rows of the term dashboard."""
        intents = defaultdict(list)
        for i in self.rows("term_intents"):
            intents[i["search_term"].lower()].append(i)
        none = [dict.fromkeys(("item_score", "rx_score", "convenience_score", "grocery_score", "alcohol_score", "pet_score", "other_vertical_score"))]
        groups = defaultdict(list)
        for r in self.base:
            term = r["search_term"]
            for i in (intents.get(term.lower()) if term is not None else None) or none:
                rx, at_least = i["rx_score"], [i[f"{c}_score"] for c in ("convenience", "grocery", "alcohol", "pet", "other_vertical")]
                groups[(
                    r["search_event_start_timestamp"].date(), r["platform"], r["district_name"], r["search_type"], r["origin"], r["country_name"],
                    r["submarket_name"], r["region_name"], term, self.buckets[term] if term is not None else None, r["is_user_id_null"],
                    "item" if (i["item_score"] or 0) > 0.7 else "store", int(rx is not None and rx > 0.005), int(rx is not None and 1 - rx >= 0.005),
                    *(int(s is not None and s >= 0.005) for s in at_least))].append(r)
        out = []
        for keys, rows in groups.items():
            clicked, converted = ([r for r in rows if r[f"is_search_{c}"] == 1] for c in ("clicked", "converted"))
            store = [r for r in rows if r["search_type"] == "store_search"]
            out.append((*keys, *(distinct(r["search_id"] for r in some) for some in (
                rows, clicked, converted, store, filter(is_zero, store), filter(is_zero, rows))),
                total(r["first_clicked_position"] for r in clicked), total(r["first_converted_position"] for r in converted)))
        return out

    def devices(self) -> list[tuple]:
        """Active devices per period and level."""
        searches, checkouts = self.device_days()
        groups = defaultdict(lambda: (set(), set(), set()))
        for v in self.rows("visitors"):
            day, device = v["event_date"], v["device_id"]
            if day < CUTOVER:
                continue
            names = v["region_name"], v["submarket_name"], v["district_name"]
            for period, start in (("day", day), ("week", day - dt.timedelta(day.weekday())), ("month", day.replace(day=1))):
                for depth, level in enumerate(("all", "region", "submarket", "district")):
                    visiting, searching, ordering = groups[period, start, level, *names[:depth], *[None] * (3 - depth)]
                    visiting.add(device)
                    if (device, day) in searches:
                        searching.add(device)
                    if (device, day) in checkouts:
                        ordering.add(device)
        return [(*keys, *map(len, found)) for keys, found in groups.items()]

    def order_funnel(self) -> list[tuple]:
        """Searches followed by a checkout of their session within 30 minutes."""
        groups = defaultdict(lambda: (set(), set(), set()))
        for r in self.base:
            if r["search_id"] is None:
                continue
            at = r["search_event_start_timestamp"]
            every, converted, ordered = groups[at.date(), r["search_term"]]
            every.add(r["search_id"])
            if r["is_search_converted"] == 1:
                converted.add(r["search_id"])
            if any(c["device_id"] == r["device_id"] and c["conversion_event_session_id"] == r["session_id"]
                   and at <= c["conversion_event_time"] <= at + dt.timedelta(minutes=30) for c in self.checkouts):
                ordered.add(r["search_id"])
        return [(*keys, len(a), len(c), len(o), len(o - c), len(o) / len(a)) for keys, (a, c, o) in groups.items()]

    def journeys(self) -> list[tuple]:
        """Search sessions with their orders."""
        sessions = defaultdict(list)
        for r in self.base:
            if r["session_id"] is not None and r["device_id"] is not None:
                sessions[r["session_id"], r["device_id"]].append(r)
        out = []
        for key, rows in sessions.items():
            times = [r["search_event_start_timestamp"] for r in rows]
            terms = [(r["search_event_start_timestamp"], r["search_term"]) for r in rows if r["search_term"] is not None]
            first, last = (min((term for at, term in terms if at == end(terms)[0]), default=None) if terms else None for end in (min, max))
            orders = {c["order_uuid"] for c in self.checkouts if (c["conversion_event_session_id"], c["device_id"]) == key} - {None}
            cents = {d["delivery_id"]: d["gov"] or 0 for d in self.rows("deliveries") if d["order_cart_uuid"] in orders}
            out.append((*key, min(times), max(times), distinct(r["search_id"] for r in rows), first, last,
                        distinct(r["search_id"] for r in rows if r["is_search_clicked"] == 1), len(orders), Decimal(sum(cents.values())) / 100))
        return out

    def top_stores(self) -> list[tuple]:
        """Stores that searchers of a term order from."""
        terms = defaultdict(set)
        for r in self.base:
            if r["search_term"] is not None and r["session_id"] is not None and r["device_id"] is not None:
                terms[r["session_id"], r["device_id"]].add(r["search_term"])
        links = {(term, c["store_id"], c["order_uuid"]) for c in self.checkouts if c["order_uuid"] is not None and c["store_id"] is not None
                 for term in terms.get((c["conversion_event_session_id"], c["device_id"]), ())}
        pairs = Counter((t, s) for t, s, _ in links)
        of_term, of_store = Counter(t for t, _ in {(t, o) for t, _, o in links}), Counter(s for s, _ in {(s, o) for _, s, o in links})
        every = len({o for _, _, o in links})
        out = []
        for term in of_term:
            ranked = sorted((-n, s) for (t, s), n in pairs.items() if t == term)[:10]
            out += [(term, s, i + 1, -n, -n / of_term[term], (-n / of_term[term]) / (of_store[s] / every)) for i, (n, s) in enumerate(ranked)]
        return out

    def corrections(self) -> list[tuple]:
        """Misspelled terms with the most searched term one edit away, from comparing all terms."""
        out = []
        for term, own in self.sessions.items():
            if term is None or len(term) < 4 or not own:
                continue
            near = [(-n, other) for other, n in self.sessions.items() if other is not None and n >= 10 * own and one_edit(term, other)]
            if near:
                empty = distinct(r["search_id"] for r in self.base if r["search_term"] == term and is_zero(r))
                out.append((term, own, empty, min(near)[1], -min(near)[0]))
        return out

    def suggestions(self) -> list[tuple]:
        """The ten most searched terms per prefix."""
        terms = {term: n for term, n in self.sessions.items() if term and n}
        by_prefix = defaultdict(list)
        for term, n in terms.items():
            for length in range(1, min(len(term), 20) + 1):
                by_prefix[term[:length]].append((-n, term))
        return [(prefix, i + 1, term, -n) for prefix, found in by_prefix.items() for i, (n, term) in enumerate(sorted(found)[:10])]

    def rescues(self) -> list[tuple]:
        """The next clicked term after searches without results."""
        sessions = defaultdict(list)
        for r in self.base:
            if r["search_id"] is not None:
                sessions[r["session_id"], r["device_id"]].append(r)
        ids, rescued = defaultdict(set), defaultdict(lambda: defaultdict(set))
        for rows in sessions.values():
            for r in filter(is_zero, rows):
                ids[r["search_term"]].add(r["search_id"])
                later = [(o["search_event_start_timestamp"], o["search_term"]) for o in rows if o["is_search_clicked"] == 1
                         and o["search_term"] != r["search_term"] and o["search_event_start_timestamp"] > r["search_event_start_timestamp"]]
                if later:
                    rescued[r["search_term"]][min(later)[1]].add(r["search_id"])
        out = []
        for term, failed in ids.items():
            n, best = min(((-len(found), other) for other, found in rescued[term].items()), default=(0, None))
            out.append((term, len(failed), len(set().union(*rescued[term].values())), best, -n))
        return out

    def assisted_orders(self) -> list[tuple]:
        """Orders per product feature that followed a search within a day."""
        searches = defaultdict(list)
        for r in self.base:
            searches[r["device_id"]].append(r["search_event_start_timestamp"])
        orders = defaultdict(lambda: defaultdict(bool))
        for c in self.completed:
            if c["order_uuid"] is not None:
                at = c["conversion_event_time"]
                near = c["device_id"] is not None and any(at - dt.timedelta(days=1) <= s <= at for s in searches[c["device_id"]])
                orders[c["product_feature"]][c["order_uuid"]] |= near
        parts = defaultdict(dict)
        for d in self.rows("deliveries"):
            parts[d["order_cart_uuid"]][d["delivery_id"]] = d["gov"] or 0

        def value(found) -> Decimal:
            return Decimal(sum(sum(parts[o].values()) for o in found)) / 100

        return [(feature, len(found), sum(found.values()), value(found), value([o for o in found if found[o]])) for feature, found in orders.items()]

    def reconciliation(self) -> list[tuple]:
        """Search sessions per day as the usage table and the dashboard count them."""
        searches, _ = self.device_days()
        ids, visited, in_usage, in_dashboard = (defaultdict(set), defaultdict(set), Counter(), Counter())
        for r in self.base:
            if r["search_id"] is not None:
                ids[r["search_event_start_timestamp"].date()].add(r["search_id"])
        for (day, *_), devices in self.visits().items():
            found = {r["search_id"] for d in devices for r in searches.get((d, day), ())} - {None}
            visited[day] |= found
            in_usage.update((day, i) for i in found)
        for row in self.dashboard():
            in_dashboard[row[0]] += row[19]
        archived = {name: Counter() for name in ("usage_archive", "dashboard_archive")}
        for name, counts in archived.items():
            for r in self.rows(name):
                if r["dte"] >= CUTOVER:
                    counts[r["dte"]] += r["search_sessions"] or 0
        repeated = Counter()
        for (day, _), n in in_usage.items():
            repeated[day] += n - 1
        out = []
        for day in {*ids, *(d for d, *_ in self.visits()), *archived["usage_archive"], *archived["dashboard_archive"]}:
            old, old_dashboard = archived["usage_archive"][day], archived["dashboard_archive"][day]
            out.append((day, len(ids[day]), len(visited[day]) + repeated[day] + old, len(ids[day] - visited[day]), repeated[day], old,
                        in_dashboard[day] + old_dashboard, in_dashboard[day] - len(ids[day]), old_dashboard))
        return out


def one_edit(a: str, b: str) -> bool:
    """Whether inserting, removing or replacing a character, or swapping two neighbours, turns ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) != len(b):
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))
    apart = [i for i in range(len(a)) if a[i] != b[i]]
    return len(apart) == 1 or len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]]
