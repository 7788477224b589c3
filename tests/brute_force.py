"""Event-by-event reference implementation of billing, used to verify the set-based operators."""

from collections import defaultdict
from dataclasses import dataclass, field
from math import ceil
from operator import itemgetter


@dataclass
class VehicleState:
    """State of a vehicle on site: its latest result, billing start time and next tick."""

    last: dict
    start: int | None = None
    spell_seq: int | None = None
    next_tick: int | None = None


@dataclass
class Billing:
    tick_until: int | None = None
    expire_before: int | None = None
    expiry_seconds: int = 86_400
    inside: dict = field(default_factory=dict)
    results: list = field(default_factory=list)
    write_offs: list = field(default_factory=list)

    def run(self, events, order=("event_unix", "seq")):
        by_plate = defaultdict(list)
        for event in sorted(events, key=itemgetter(*order)):
            by_plate[event["license_plate"]].append(event)
        for plate, history in by_plate.items():
            for event in history:
                self._let_time_pass(plate, event["event_unix"])
                self._apply(plate, event)
            self._let_time_pass(plate, float("inf"))
        return self

    def _let_time_pass(self, plate, until):
        vehicle = self.inside.get(plate)
        while (
            vehicle
            and self.tick_until
            and vehicle.next_tick
            and vehicle.next_tick < min(until, self.tick_until + 1)
        ):
            tick = vehicle.last | {
                "seq": vehicle.spell_seq,
                "event_unix": vehicle.next_tick,
            }
            self._emit(vehicle, tick, "PARKED", "periodic_update")
            vehicle.next_tick += 60
        if vehicle and self.expire_before:
            last_result = vehicle.last
            expiry = last_result["event_unix"] + self.expiry_seconds
            if expiry < min(until, self.expire_before):
                copied_fields = {
                    name: last_result[name]
                    for name in ("site_id", "status", "total_cost")
                }
                id_fields = {"last_seq": last_result["seq"], "license_plate": plate}
                self.write_offs.append(
                    id_fields | copied_fields | {"expired_unix": expiry}
                )
                del self.inside[plate]

    def _apply(self, plate, event):
        status = event["status_code"]
        vehicle = self.inside.get(plate)
        if status == "ENTERING" and not vehicle:
            self.inside[plate] = VehicleState({})
            self._emit(self.inside[plate], event, status, "vehicle_entered")
        elif status == "PARKED" and vehicle and vehicle.last["status"] == "PARKED":
            self._emit(vehicle, event, status, "parking_updated")
        elif status == "PARKED":
            now = event["event_unix"]
            self.inside[plate] = VehicleState({}, now, event["seq"], now + 60)
            self._emit(self.inside[plate], event, status, "vehicle_parked", blocks=1)
        elif status == "MOVING" and vehicle:
            vehicle.next_tick = None
            self._emit(
                vehicle, event, status, "vehicle_moving", vehicle.last["parked_blocks"]
            )
        elif status == "EXITING" and vehicle:
            self._emit(self.inside.pop(plate), event, status, "vehicle_exiting")

    def _emit(self, vehicle, event, status, action, blocks=None):
        elapsed = 0 if vehicle.start is None else event["event_unix"] - vehicle.start
        blocks = ceil(elapsed / 600) if blocks is None else blocks
        copied_fields = ("seq", "site_id", "event_unix", "license_plate", "location")
        vehicle.last = {name: event[name] for name in copied_fields} | {
            "status": status,
            "action": action,
            "parked_duration_minutes": elapsed / 60,
            "parked_blocks": blocks,
            "total_cost": blocks * 10_000,
            "event_type": (
                "timer_event" if action == "periodic_update" else "vehicle_event"
            ),
        }
        self.results.append(vehicle.last)
