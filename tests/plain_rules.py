"""Rule versions judged and applied one rule at a time, as an independent check of the jobs."""

from __future__ import annotations

import ipaddress
import re
from collections import Counter, namedtuple

Rule = namedtuple("Rule", "file line_no owner text action proto src src_port dest dest_port sid evaluable")
HEADER = re.compile(r"(\S+)\s+(\S+)\s+(\S+)\s+(\S+)\s+(->|<>)\s+(\S+)\s+(\S+)\s+\((.*)\)", re.S)
ANY = "any"


def parse(file, line_no, owner, line):
    """The rule in a line, with action None if it is malformed; None for comments and blanks."""
    text = line.strip()
    if not text or text.startswith("#"):
        return None
    m = HEADER.fullmatch(text)
    if not m:
        return Rule(file, line_no, owner, text, *[None] * 7, False)
    action, proto, src, src_port, direction, dest, dest_port, options = m.groups()
    pieces = [p.strip() for p in re.findall(r'(?:[^;"]|"[^"]*")+', options) if p.strip()]
    names = [p.partition(":")[0].strip() for p in pieces]
    sids = [p.partition(":")[2].strip() for p, n in zip(pieces, names, strict=True) if n == "sid"]
    sid = int(sids[0]) if sids and re.fullmatch(r"[+-]?\d+", sids[0]) else None
    plain = proto.lower() in ("ip", "tcp", "udp", "icmp", "http") and direction == "->" and set(names) <= {"msg", "classtype", "sid", "rev"}
    return Rule(file, line_no, owner, text, action.lower(), proto.lower(), src, src_port, dest, dest_port, sid, plain and sid is not None)


def resolve(value, groups, ports, seen=()):
    """Inclusive ranges, ANY, or None for a value that cannot be resolved."""
    found, unbounded = [], False
    for item in filter(None, (i.strip() for i in re.sub(r"[\[\]]", "", value).split(","))):
        if item.startswith("$"):
            name = item[1:]
            part = None if name in seen or name not in groups else resolve(groups[name], groups, ports, (*seen, name))
            if part is None:
                return None
            unbounded |= part == ANY
            found += [] if part == ANY else part
        elif item.lower() == ANY:
            unbounded = True
        elif ports:
            m = re.fullmatch(r"(\d*)(:?)(\d*)", item)
            if not m:
                return None
            lo = int(m[1] or 0)
            found.append((lo, int(m[3] or 65535) if m[2] else lo))
        else:
            try:
                net = ipaddress.ip_network(item, strict=False)
            except ValueError:
                return None
            found.append((int(net[0]), int(net[-1])))
    return ANY if unbounded else found


def holds(ranges, value):
    return ranges == ANY or (value is not None and any(lo <= value <= hi for lo, hi in ranges))


class Versions:
    """Every version's kept and resolved rules; ``t`` has the input tables as lists of rows."""

    def __init__(self, t):
        groups = {r.name: r.value for r in t["address_groups"]}
        off = {r.proto.lower() for r in t["app_protocols"] if not r.enabled or r.detection_enabled is False}
        self.order = [r.version_id for r in sorted(t["rule_versions"], key=lambda r: (r.created_at, r.version_id))]
        self.created = {r.version_id: r.created_at for r in t["rule_versions"]}
        self.lines = {v: [] for v in self.order}
        for r in t["rule_version_lines"]:
            if rule := parse(r.file, r.line_no, r.owner, r.line):
                self.lines[r.version_id].append(rule)
        self.kept = {v: [r for r in rules if r.proto not in off] for v, rules in self.lines.items()}
        values = {(x, p) for rules in self.kept.values() for r in rules if r.action for x, p in ((r.src, False), (r.dest, False), (r.src_port, True), (r.dest_port, True))}
        self.ranges = {v: resolve(v[0], groups, v[1]) for v in values}
        self.owned = {r.owner: (r.lo, r.hi) for r in t["sid_ranges"]}
        self.priority = {}
        for r in t["rule_files"]:
            self.priority[r.file] = min(r.file_priority, self.priority.get(r.file, r.file_priority))

    def fields(self, r):
        return [self.ranges[x] for x in ((r.src, False), (r.src_port, True), (r.dest, False), (r.dest_port, True))]

    def passes(self, version):
        rules = self.kept[version]
        uses = Counter(r.sid for r in rules)
        own = [r for r in rules if r.file == "ioc_generated.rules"]
        for r in own:
            lo, hi = self.owned.get(r.owner, (1, 0))
            if r.action is None or r.sid is None or uses[r.sid] > 1 or not lo <= r.sid <= hi or None in self.fields(r):
                return False
        return any(r.action == "drop" for r in own)

    def fallback(self, version):
        """The latest earlier version that passes."""
        earlier = self.order[: self.order.index(version)]
        return next((v for v in reversed(earlier) if self.passes(v)), None)

    def published(self, version):
        """The version's published rules by sid, each with its file priority and line number."""
        best = {}
        for r in self.kept.get(version, []):
            if r.action and r.sid is not None and r.file in self.priority and None not in self.fields(r):
                key = (self.priority[r.file], r.line_no)
                if r.sid not in best or key < best[r.sid][0]:
                    best[r.sid] = (key, r)
        return best

    def rules(self, version):
        """Published rules that can decide a record, strongest first."""
        best = self.published(version).values()
        chosen = [(r.action != "pass", key[0], r.sid, r, self.fields(r)) for key, r in best if r.evaluable and r.action in ("pass", "drop")]
        return sorted(chosen, key=lambda c: c[:3])


def judge(rules, rec):
    """(action, sid, owner) for one record."""

    def number(address):
        try:
            return int(ipaddress.IPv4Address(address))
        except ValueError:
            return None

    src, dest, proto = number(rec.src_ip), number(rec.dest_ip), rec.proto.lower()
    for _, _, sid, r, (srcs, src_ports, dests, dest_ports) in rules:
        fits = r.proto == "ip" or (r.proto == proto and proto != "http") or (r.proto == "http" and (rec.app_proto or "").lower() == "http")
        if fits and holds(srcs, src) and holds(dests, dest) and holds(src_ports, rec.src_port) and holds(dest_ports, rec.dest_port):
            return r.action, sid, r.owner
    return "pass", None, None
