"""URL parsing, normalization and allow/block rule matching."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from typing import NamedTuple
from urllib.parse import unquote

ALLOW, BLOCK = "allow", "block"

# The full rule set is shipped to every task, so its size is capped.
MAX_RULES = 2_000_000

# Tracking parameters identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = re.compile(r"(utm_\w+|gclid|fbclid|msclkid)(=|$)")
_URL_PARTS_PATTERN = re.compile(r"://([^/?#]*)([^?#]*)\??([^#]*)")
_DEFAULT_PORT_PATTERN = re.compile(r"\.?(:(80|443)?)?$")
_PERCENT_ESCAPE_PATTERN = re.compile(r"%[0-9A-Fa-f]{2}")
_UNRESERVED_CHARS = frozenset(string.ascii_letters + string.digits + "-._~")
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The concatenated host and path, e.g. ``example.org/news/``."""
        return self.host + self.path


class RuleIndex:
    """URL rules indexed by host."""

    def __init__(self, rules: Iterable[Rule]) -> None:
        self._by_host: dict[str, list[Rule]] = {}
        for count, rule in enumerate(rules, 1):
            if rule.verdict not in (ALLOW, BLOCK):
                raise ValueError(f"a verdict is {ALLOW} or {BLOCK}: {rule}")
            if count > MAX_RULES:
                raise ValueError(f"more than {MAX_RULES} rules")
            self._by_host.setdefault(rule.host.translate(_ASCII_LOWER), []).append(rule)
        self._most_labels = max(
            (host.count(".") + 1 for host in self._by_host), default=0
        )

    def fitting(self, host: str, path: str) -> Rule | None:
        """Return the longest matching rule, breaking ties in favor of allow rules."""
        labels = host.rsplit(".", self._most_labels)
        matches = [
            rule
            for start in range(len(labels))
            for rule in self._by_host.get(".".join(labels[start:]), ())
            if path.startswith(rule.path)
        ]
        return min(matches, key=lambda rule: (-len(rule.name), rule), default=None)


def host_and_path(url: str | None) -> tuple[str, str]:
    """Return the host and path after the first ``://``, or two empty strings if it is absent.

    ASCII letters in the host are lowercased; nothing else is normalized.
    """
    parts = _URL_PARTS_PATTERN.search(url or "")
    return (parts[1].translate(_ASCII_LOWER), parts[2]) if parts else ("", "")


def normalised(url: str | None) -> str | None:
    """Return the normalized form of a URL, or None if it has no host.

    Strips the scheme, userinfo, default port, fragment and tracking parameters, decodes
    percent-encoded unreserved characters, and resolves dot segments.
    """
    parts = _URL_PARTS_PATTERN.search((url or "").strip())
    host = (
        _DEFAULT_PORT_PATTERN.sub("", parts[1].rpartition("@")[2].lower(), count=1)
        if parts
        else ""
    )
    if not host:
        return None
    segments = _PERCENT_ESCAPE_PATTERN.sub(_normalize_percent_escape, parts[2]).split(
        "/"
    )[1:]
    path: list[str] = []
    for segment in segments:
        if segment == "..":
            del path[-1:]
        elif segment != ".":
            path.append(segment)
    if segments[-1:] in (["."], [".."]):
        path.append("")
    query = "&".join(
        param
        for param in parts[3].split("&")
        if param and not _TRACKING_PARAM_PATTERN.match(param)
    )
    return f"://{host}/{'/'.join(path)}" + (f"?{query}" if query else "")


def _normalize_percent_escape(escape: re.Match[str]) -> str:
    char = unquote(escape[0])
    return char if char in _UNRESERVED_CHARS else escape[0].upper()
