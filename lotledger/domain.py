"""Car park domain definitions: message codes, time conventions and the tariff."""

from dataclasses import dataclass

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Cameras report local time, and business days end at local midnight.
UTC_OFFSET = 7 * HOUR

# Allowed lateness: how long streaming jobs wait for a message before treating it as late.
LATENESS = 10 * MINUTE

EVENT_TOPIC = "raw-events"
RESULT_TOPIC = "processed-results"
TOPIC_PARTITIONS = 3

# Placeholder values for unreadable and missing plates, shared by many vehicles.
SHARED_PLATES = ("NOREAD", "")
UNREADABLE_PLATE = SHARED_PLATES[0]

# Default layout for sites that do not declare one.
DEFAULT_FLOORS = "ABCDEF"
DEFAULT_SLOTS_PER_FLOOR = 10

# Key columns and sort orders used by most jobs. `seq` is the message sequence number and tiebreaker.
PLATE_KEY = ("license_plate",)
SLOT_KEY = ("site_id", "location")
EVENT_ORDER = ("event_unix", "seq")
ARRIVAL_ORDER = ("received_at", "seq")

# Cumulative billing measures that a result reports for a stay.
MEASURE_COLUMNS = ("parked_duration_minutes", "parked_blocks", "total_cost")


class Status:
    """Vehicle status codes reported by cameras."""

    ENTERING = "ENTERING"
    PARKED = "PARKED"
    MOVING = "MOVING"
    EXITING = "EXITING"
    ALL = (ENTERING, PARKED, MOVING, EXITING)


class Action:
    """Action codes emitted by billing for a vehicle event or a timer tick."""

    ENTERED = "vehicle_entered"
    PARKED = "vehicle_parked"
    UPDATED = "parking_updated"
    MOVING = "vehicle_moving"
    EXITING = "vehicle_exiting"
    TICK = "periodic_update"


class EventType:
    """The type of event that triggered a result."""

    VEHICLE = "vehicle_event"
    TIMER = "timer_event"


class Op:
    """The change operation that a result applies to its slot."""

    ENTER = "enter"
    UPSERT = "upsert"
    DELETE = "delete"


@dataclass(frozen=True)
class Tariff:
    """Parking costs `block_price` VND per started block, recalculated every `tick_seconds`."""

    block_seconds: int = 10 * MINUTE
    block_price: int = 10_000
    tick_seconds: int = MINUTE

    def __post_init__(self) -> None:
        if self.block_seconds < 1 or self.tick_seconds < 1:
            raise ValueError("blocks and ticks must last at least one second")


STANDARD_TARIFF = Tariff()
