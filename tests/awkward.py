"""Generate a small dataset that covers a wide range of edge cases.

All data is synthetic, including the deliberately malformed timestamps, numbers and CSV lines. Users
cluster on the antimeridian, at both poles and at a single point. Keys are skewed: one account sends a third
of the messages, one channel and one message id dominate, and two accounts subscribe to every channel.
"""

import datetime as dt
import math
import random

from tests.tables import day, event, join, message, write_dataset

HIGH_VOLUME_USER = 7
HEAVY_SUBSCRIBERS = (11, 12)
CHANNELS = list(range(-5, 85))
USERS = [-(2**63), -3, 0, *range(1, 130), 2**63 - 1]
FIRST_FEED_DAY = 113

CITIES = [
    ("10", "Dateline East", "-16,5", "179,9"),
    ("9", "Dateline West", "-16,6", "-179,8"),
    ("2", "Twin", " 10,25 ", "20.5"),
    ("11", "Same Centre", "10,25", "20,50"),
    ("3", "Twin", "10,3", "20,9"),
    ("4", 'L\'Île \\ "Nord"', "89,5", "3"),
    ("5", "Deep South", "-90", "0"),
    ("6", "Null Island", "0", "-0"),
    ("7", "Westport", "45,5", "-73,6"),
    ("0", "Malformed", "1,2,3", "4"),
    ("01", "Too Far North", "90,1", "4"),
    ("02", "No Longitude", "5", None),
    ("03", "Trailing Break", "5\n", "5"),
    ("04", "Exponent", "1e1", "5"),
]

TIMEZONES = [
    ("10", "Pacific/Fiji"),
    ("9", "Pacific/Chatham"),
    ("11", "Australia/Lord_Howe"),
    ("2", "Europe/Paris"),
    ("3", "Asia/Kathmandu"),
    ("4", "europe/oslo"),
    ("5", "+10:00"),
    ("6", None),
    ("7", "America/Toronto"),
    ("99", "UTC"),
]

# User location clusters as (centre, spread), both in degrees of latitude and longitude.
_LOCATION_CLUSTERS = [
    ((-16.55, 180.0), (0.006, 0.006)),
    ((10.26, 20.7), (0.008, 0.008)),
    ((10.26, 20.7), (0.0, 0.0)),
    ((89.997, 0.0), (0.003, 180.0)),
    ((-89.998, 0.0), (0.004, 180.0)),
    ((0.0, 0.0), (0.004, 0.004)),
    ((45.4, -73.5), (0.3, 0.3)),
]
_EDGE_CASE_POSITIONS = [
    (None, None),
    (None, 20.0),
    (10.0, None),
    (math.nan, 20.0),
    (math.nan, math.nan),
    (999.0, 999.0),
    (120.0, 10.0),
    (10.0, -math.inf),
    (0.0, 0.0),
    (-0.0, -0.0),
    (90.0, 180.0),
    (-16.55, -180.0),
    (-16.55, 180.0),
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "0000-00-00 00:00:00",
    "2024-02-30 10:00:00",
    "2024-01-10 24:00:00",
    "2024-01-10 23:59:60",
    "2024-01-10T10:00:00",
    "2024-1-10 10:00:00",
    "2024-01-10 10:00:00\n",
    " 2024-01-10 10:00:00",
    "1969-12-31 23:59:59",
    "1970-01-01 00:00:00",
    "2034-01-10 10:00:00",
    "2024-03-10 02:30:00",
    "2024-04-06 15:10:00",
]
_EDGE_CASE_EVENT_TYPES = [None, "", "MESSAGE", "Reaction", "a/b=c", "007", "message "]


def _make_ring(*vertices):
    return [
        None if vertex is None else {"lat": vertex[0], "lon": vertex[1]}
        for vertex in vertices
    ]


AREAS = [
    (1, "UTC", _make_ring((0, 0), (50, 50))),
    (2, "UTC", _make_ring((-80, -170), (80, -170), (80, math.nan), (-80, 170))),
    (3, "UTC", _make_ring((-80, -170), (80, -170), None, (-80, 170))),
    (4, "UTC", []),
    (5, "Asia/Kathmandu", _make_ring((2, 2), (2, 3), (3, 3), (3, 2))),
    (6, "Europe/Paris", _make_ring((0, 0), (0, 8), (8, 8), (4, 4), (8, 0), (8, 0))),
    (7, "Mars/Olympus", _make_ring((10, 20), (11, 21), (10, 21), (11, 20))),
    (8, "America/Toronto", _make_ring((45, -74), (46, -73.5), (45.2, -73))),
    (9, "Pacific/Fiji", _make_ring((-90, 100), (-90, 180), (90, 180), (90, 100))),
]


class _TestDataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.last_id = -40
        self.clock = {}

    def position(self, user, on):
        draw = self.random.random()
        if draw < 0.06:
            return self.random.choice(_EDGE_CASE_POSITIONS)
        if draw < 0.12:
            return float(self.random.randint(-1, 9)), float(self.random.randint(-1, 9))
        cluster_index = user + (user % 4 == 0 and on > 60) * 2
        if user == HIGH_VOLUME_USER or draw < 0.16:
            cluster_index = self.random.randrange(len(_LOCATION_CLUSTERS))
        (lat, lon), (lat_spread, lon_spread) = _LOCATION_CLUSTERS[
            cluster_index % len(_LOCATION_CLUSTERS)
        ]
        lat = max(-90.0, min(90.0, lat + self.random.uniform(-lat_spread, lat_spread)))
        return round(lat, 6), round(
            (lon + self.random.uniform(-lon_spread, lon_spread) + 180) % 360 - 180, 6
        )

    def event(self, on):
        choice = self.random.choice
        user = choice(USERS)
        timestamp = f"{day(on)} {choice([1, 5, 12, 23]):02d}:{choice([0, 10, 30, 59]):02d}:{choice([0, 0, 1]):02d}"
        fields = {
            "datetime": (
                choice(_EDGE_CASE_TIMESTAMPS)
                if self.random.random() < 0.08
                else timestamp
            )
        }
        type_draw = self.random.random()
        if type_draw < 0.6:
            user = HIGH_VOLUME_USER if self.random.random() < 0.34 else user
            self.last_id += 1
            message_id = self.last_id - choice([0] * 12 + [1, 30, 300])
            contact = USERS[
                (USERS.index(user) + choice([-2, -1, 0, 1, 2])) % len(USERS)
            ]
            recipient = choice(
                [
                    None,
                    contact,
                    contact,
                    HIGH_VOLUME_USER,
                    choice(USERS),
                    500 + user % 9,
                ]
            )
            text = choice([None, "", "hi", "hi ", "é\n", "é\n", "x" * 5000])
            return message(
                message_id,
                user,
                on,
                self.position(user, on),
                recipient,
                message=text,
                **fields,
            )
        if type_draw < 0.8:
            target_id = choice(
                [
                    self.last_id - self.last_id % 200,
                    self.last_id - self.random.randrange(20),
                ]
            )
            return event(
                "reaction",
                on,
                self.position(user, on),
                message_id=target_id,
                user=user,
                **fields,
            )
        channel = choice(
            [
                CHANNELS[0],
                CHANNELS[user % 5 + 1],
                CHANNELS[user % 3 + 6],
                choice(CHANNELS[:25]),
            ]
        )
        return event(
            "subscription",
            on,
            self.position(user, on),
            user=user,
            subscription_channel=channel,
            **fields,
        )

    def spoil(self, row):
        draw = self.random.random()
        if draw < 0.01:
            return {**row, "event": None}
        if draw < 0.04:
            return {**row, "event_type": self.random.choice(_EDGE_CASE_EVENT_TYPES)}
        if draw < 0.07:
            return {**row, "date": None}
        if draw < 0.17:
            return {
                **row,
                "event": {**row["event"], self.random.choice(list(row["event"])): None},
            }
        if draw < 0.19:
            return {
                **row,
                "event": {
                    **row["event"],
                    "message_from": 3,
                    "user": 4,
                    "subscription_channel": 2,
                },
            }
        return row

    def events(self, days, events_per_day):
        rows = [
            self.spoil(self.event(on)) for on in days for _ in range(events_per_day)
        ]
        return rows + self.random.sample(rows, len(rows) // 20)

    def place_fields(self, place_id):
        coords = [
            (
                None
                if degrees is None
                else f"{degrees:.4f}".replace(".", self.random.choice(".,"))
            )
            for degrees in self.position(self.random.randrange(100), 1)
        ]
        name = self.random.choice(
            [None, "", " Padded ", "ÉCLAIR", "éclair", '"Quoted', "Tab\t"]
        )
        return (
            place_id,
            name,
            coords[0] and self.random.choice(["", " "]) + coords[0],
            coords[1],
        )

    def place_file(self, localities):
        lines = ["id;city;lat;lng"]
        for _ in range(25):
            updated_fields = self.place_fields(str(self.random.randrange(420)))
            fields = self.random.choice(
                [updated_fields, self.random.choice(localities)]
            )
            line = ";".join(field or "" for field in fields)
            lines.append(
                self.random.choice(
                    [line] * 8
                    + ["", " ", ";;;", f"{line};", f" {line}", ";x;1;2", "5;x;1"]
                )
            )
        return (
            "".join(
                line + self.random.choice(["\r", "\r", "\n", "\r\n"]) for line in lines
            )
            + lines[-1]
        )


def _make_long_tail_events():
    """Generate a long chain of mutual contacts with null positions, and short user histories with some null dates."""
    chain = [1000 + (n * 37) % 61 for n in range(12)] + [1]
    edges = [pair for a, b in zip(chain, chain[1:]) for pair in ((a, b), (b, a))]
    rows = [
        message(90_000 + n, a, 5, (None, None), b) for n, (a, b) in enumerate(edges)
    ]
    rng = random.Random(3)
    for n in range(240):
        position = rng.choice(
            [(10.25, 20.5), (10.25, 20.5), (10.3, 20.9), (45.0, -73.0)]
        )
        rows.append(
            message(
                100_000 + n,
                2000 + rng.randrange(60),
                rng.choice([None, 1, 2, 40, 80]),
                position,
            )
        )
    return rows


def write_tables(output_dir, seed=1):
    """Write all tables to `output_dir` and return its path as a string."""
    generator = _TestDataGenerator(seed)
    history = (
        generator.events([*range(1, 50), *range(53, FIRST_FEED_DAY)], 28)
        + _make_long_tail_events()
    )
    history += [
        join(user, channel, 9) for user in HEAVY_SUBSCRIBERS for channel in CHANNELS
    ]
    history += [
        message(95_000, 3000, 3, swapped_coords)
        for swapped_coords in [(179.7, -16.4), (150.0, -30.0)]
    ]
    history += [
        message(
            None, HIGH_VOLUME_USER, 30, (10.26, 20.7), 1, datetime="2024-01-30 12:00:00"
        )
    ] * 150

    late_events = generator.events(
        range(80, FIRST_FEED_DAY), 1
    ) + generator.random.sample(history, 40)
    new_events = generator.events(range(FIRST_FEED_DAY, FIRST_FEED_DAY + 14), 40)
    feed_start = dt.datetime.combine(day(FIRST_FEED_DAY), dt.time(), dt.UTC)
    feed = []
    for feed_id, row in enumerate(new_events + late_events):
        event_day_start = (
            dt.datetime.combine(row["date"], dt.time(), dt.UTC)
            if row["date"]
            else feed_start
        )
        delay = dt.timedelta(
            hours=generator.random.choice([1, 12, 24, 24, 49, 53, 60, 200])
        )
        feed.append(
            {
                "feed_id": feed_id,
                "arrived_at": max(feed_start, event_day_start + delay),
                **row,
            }
        )

    localities = [generator.place_fields(str(i)) for i in range(400)]
    place_files = [
        (f"places_{i:02d}.csv", generator.place_file(localities)) for i in range(12)
    ]
    place_files += [
        ("places_empty.csv", ""),
        ("places_header.csv", "id;city;lat;lng\r\n"),
    ]
    return write_dataset(
        output_dir,
        geo_events=history,
        geo_event_feed=feed,
        geo_cities=CITIES,
        geo_localities=localities,
        place_files=place_files,
        city_timezones=TIMEZONES,
        timezone_areas=AREAS,
    )
