"""Derive device, OS and browser labels from user agent strings.

Substring matching is cheap enough to run on every row and needs no shuffle. Rule order matters
because of compatibility tokens: iOS includes "like Mac OS X" and Chrome includes "Safari".
"""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column

from cartlens.functions.conditions import first_match


def _contains_any(agent: Column, *markers: str) -> Column:
    return reduce(or_, [agent.contains(marker) for marker in markers])


def platform_labels(agent: Column) -> dict[str, Column]:
    """Return ``device_type``, ``os`` and ``browser``. Unknown devices default to ``Desktop``."""
    contains = partial(_contains_any, agent)
    is_ios = contains("iPod", "iPad", "iPhone")
    is_android = contains("Android")
    device_rules = [
        (contains("iPod"), "iPod"),
        (contains("iPad"), "iPad"),
        (contains("iPhone"), "iPhone"),
        (is_android & contains("Tablet"), "Generic Tablet"),
        (is_android | contains("Windows CE"), "Generic Smartphone"),
        (contains("Macintosh"), "Mac"),
    ]
    os_rules = [
        (is_ios, "iOS"),
        (is_android, "Android"),
        (contains("Windows"), "Windows"),
        (contains("Mac OS X"), "Mac OS X"),
        (contains("Linux"), "Linux"),
    ]
    browser_rules = [
        (contains("CriOS"), "Chrome Mobile iOS"),
        (contains("FxiOS"), "Firefox iOS"),
        (contains("Opera"), "Opera"),
        (contains("MSIE", "Trident"), "IE"),
        (contains("Firefox") & is_android & ~is_ios, "Firefox Mobile"),
        (contains("Firefox"), "Firefox"),
        (contains("Chrome"), "Chrome"),
        (contains("Safari") & is_ios, "Mobile Safari"),
        (contains("Safari"), "Safari"),
    ]
    return {
        "device_type": first_match(device_rules).otherwise("Desktop"),
        "os": first_match(os_rules).otherwise("Other"),
        "browser": first_match(browser_rules).otherwise("Other"),
    }


def coarse_labels(agent: Column) -> dict[str, Column]:
    """Return the coarse-grained labels used by legacy platform reports."""
    contains = partial(_contains_any, agent)
    os_rules = [
        (contains("Windows"), "Windows"),
        (contains("Mac"), "MacOS"),
        (contains("Linux"), "Linux"),
        (contains("Android"), "Android"),
    ]
    browser_rules = [(contains(name), name) for name in ("Chrome", "Firefox", "Safari")]
    return {
        "coarse_device": first_match([(contains("Mobile"), "Mobile")]).otherwise(
            "Desktop"
        ),
        "coarse_os": first_match(os_rules).otherwise("Other"),
        "coarse_browser": first_match(browser_rules).otherwise("Other"),
    }
