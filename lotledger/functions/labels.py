"""Display label formatting for the boards."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vietnamese display strings for minutes, currency, a free slot and a missing plate.
MINUTES_LABEL = "phút"
CURRENCY_LABEL = "VNĐ"
FREE_SLOT_LABEL = "Trống"
NO_PLATE_LABEL = "N/A"

# Maximum number of plate characters that fit in a desk board grid cell.
CELL_WIDTH = 10


def money_label(amount: Column, separator: str = ",") -> Column:
    """Format a whole amount with thousands separators: `1,230,000`, or Vietnamese `1.230.000`."""
    return F.translate(F.format_number(amount, 0), ",", separator)


def minutes_label(minutes: Column) -> Column:
    """Format minutes to one decimal place, with half-even rounding and no thousands separator."""
    return F.translate(F.format_number(minutes, 1), ",", "")


def duration_label(minutes: Column) -> Column:
    """Format a duration as `5 phút` if under an hour, otherwise as `1h 5 phút`.

    Hours are extracted before the minutes are rounded, so 119.6 becomes `1h 60 phút`.
    """
    has_hours = minutes >= 60
    hours = F.when(
        has_hours, F.concat(F.floor(minutes / 60).cast("string"), F.lit("h"))
    )
    remaining_minutes = F.when(has_hours, minutes % 60).otherwise(minutes)
    return F.concat_ws(
        " ",
        hours,
        F.floor(remaining_minutes + 0.5).cast("string"),
        F.lit(MINUTES_LABEL),
    )


def truncate_plate(plate: Column) -> Column:
    """Truncate a plate to the grid cell width."""
    return plate.substr(1, CELL_WIDTH)


def slot_label(
    is_occupied: Column, plate: Column, minutes: Column, cost: Column
) -> Column:
    """A slot's tooltip: `29A-12345 - 1h 5 phút - 70.000 VNĐ`, or the word for a free slot."""
    cost_label = F.concat_ws(" ", money_label(cost, "."), F.lit(CURRENCY_LABEL))
    plate_label = F.coalesce(plate, F.lit(NO_PLATE_LABEL))
    occupied_label = F.concat_ws(
        " - ", plate_label, duration_label(minutes), cost_label
    )
    return F.when(is_occupied, occupied_label).otherwise(FREE_SLOT_LABEL)
