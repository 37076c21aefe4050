"""Builders for small event tables made up inside the tests."""

from __future__ import annotations

from adlens.schema import AD_LOG_FIELDS, AD_LOG_SCHEMA

_DEFAULTS = {"s": "", "i": 0, "d": 0.0}


def event_rows(spark, rows: list[dict]):
    """An event table where every column not given takes its missing-value sentinel."""
    full = []
    for i, row in enumerate(rows):
        values = {name: _DEFAULTS[kind] for name, kind in AD_LOG_FIELDS}
        values["sessionid"] = f"s{i}"
        values.update(row)
        full.append(tuple(values[name] for name, _ in AD_LOG_FIELDS))
    return spark.createDataFrame(full, AD_LOG_SCHEMA)


def log_line(values: dict, n_fields: int = 85) -> str:
    """A raw comma-separated log line with the given fields set and the rest empty."""
    names = [name for name, _ in AD_LOG_FIELDS]
    fields = [""] * max(n_fields, 85)
    for name, value in values.items():
        fields[names.index(name)] = str(value)
    return ",".join(fields[:n_fields])


def standin_resolver():
    """An offline geocoder made up for the tests: areas derived from the point's geohash."""
    import json

    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"

    def cell(lon, lat):
        box = [-180.0, 180.0, -90.0, 90.0]
        bits, out, even = "", "", True
        while len(out) < 8:
            lo, hi = (0, 1) if even else (2, 3)
            mid = (box[lo] + box[hi]) / 2
            value = lon if even else lat
            if value >= mid:
                bits += "1"
                box[lo] = mid
            else:
                bits += "0"
                box[hi] = mid
            even = not even
            if len(bits) == 5:
                out += alphabet[int(bits, 2)]
                bits = ""
        return out

    def resolve(lon, lat):
        g = cell(lon, lat)
        if g.endswith("z"):
            return json.dumps({"status": "0"})
        areas = [{"name": g + "-a"}, {"name": g + "-b"}] if g[-1].isdigit() else []
        return json.dumps({"status": "1", "regeocode": {"addressComponent": {"businessAreas": areas}}})

    return resolve, cell
