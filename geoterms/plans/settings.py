"""Locations, time ranges and search terms used by the standard reports."""

from datetime import date

HOME = {"lon": -105.27, "lat": 40.01}

ALL_TIME = {"start": 0, "end": 9_999_999_999}
NEW_YEARS_EVE = {"start": 1_388_448_000, "end": 1_388_534_400}
FLOOD_WEEK = {"start": 1_386_806_400, "end": 1_387_411_200}

SQUARE = {**HOME, "radius_m": 100}
DOWNTOWN = {**HOME, "radius_m": 1_000}
TOWN = {**HOME, "radius_m": 5_000}
REGION = {**HOME, "radius_m": 100_000}

FIRST_DAY = date(2013, 11, 1)
LAST_DAY = date(2014, 1, 9)

EVENT_WORD = "flood"
LOCAL_WORD = "boulder"
NIGHTLIFE_WORD = "drunk"
EVENT_PATTERN = "FLOOD(s|ed|ing| warning)?|[0-9]+ cm"
WEATHER_PATTERN = "flood(s|ed|ing)?|rain"
