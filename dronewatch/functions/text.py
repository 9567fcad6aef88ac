"""Text forms of times and numbers, computed without any session time zone.

Zone-less timestamps (timestamp_ntz) are split with hour()/minute()/second()
and timestampdiff(), which never consult the session zone. date_format() and
date_trunc() do, so they are not used on zone-less values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MICROS_PER_HOUR = 3_600_000_000


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp, read as UTC."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _c(ts))


def ntz_to_instant(ts: Column | str) -> Column:
    """The instant whose UTC wall-clock equals the zone-less timestamp (a TIMESTAMP)."""
    return F.timestamp_micros(ntz_micros(ts))


def instant_to_ntz(ts: Column | str) -> Column:
    """The UTC wall-clock of an instant, as a zone-less timestamp."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_c(ts)), F.expr(_EPOCH_NTZ))


def ntz_seconds(ts: Column | str) -> Column:
    return ntz_micros(ts) / F.lit(1_000_000.0)


def ntz_hour_start(ts: Column | str) -> Column:
    """The zone-less timestamp cut to the whole hour, still zone-less."""
    t = _c(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def utc_hour_start(ts: Column | str) -> Column:
    """A zoned timestamp cut to the whole UTC hour (independent of the session zone)."""
    t = _c(ts)
    micros = F.unix_micros(t)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def delay_seconds(broker_ts: Column | str, created: Column | str) -> Column:
    """Broker time minus report time in seconds; `created` is read as UTC wall-clock."""
    return (F.unix_micros(_c(broker_ts)) - ntz_micros(created)) / F.lit(1_000_000.0)


def local_datetime_text(ts: Column | str) -> Column:
    """ISO local date-time the way java.time.LocalDateTime prints it.

    yyyy-MM-ddTHH:mm, then :ss unless seconds and fraction are both zero,
    then the fraction as 3 digits when it is whole milliseconds, else 6,
    and none when it is zero.
    """
    t = _c(ts)
    frac = F.pmod(ntz_micros(t), F.lit(1_000_000))
    sec = F.second(t)
    head = F.concat(F.to_date(t).cast("string"), F.lit("T"),
                    F.lpad(F.hour(t).cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(F.minute(t).cast("string"), 2, "0"))
    frac_text = (F.when(frac == 0, F.lit(""))
                 .when(F.pmod(frac, F.lit(1000)) == 0,
                       F.concat(F.lit("."), F.lpad((frac / 1000).cast("int").cast("string"), 3, "0")))
                 .otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))))
    return (F.when(t.isNull(), F.lit(None).cast("string"))
            .when((sec == 0) & (frac == 0), head)
            .otherwise(F.concat(head, F.lit(":"), F.lpad(sec.cast("string"), 2, "0"), frac_text)))


def _large_float_text(f: Column) -> Column:
    """Shortest text of a float of 10^7 or more in magnitude: the first precision that reads back.

    Of the powers of two, 2^87 and 2^90 get one digit more than they need.
    """
    texts = [F.format_string(f"%.{digits}e", f.cast("double")) for digits in range(1, 9)]
    shortest = F.coalesce(*[F.when(t.try_cast("float") == f, t) for t in texts])
    return F.regexp_replace(shortest, "e[+]0?", "E")


def float_text(x: Column | str) -> Column:
    """Shortest decimal that reads back as the same 32-bit float, in Java's layout.

    At least one digit after the point, and the d.dddE±n form below 0.001
    and from 10^7 in magnitude (0.0005 -> 5.0E-4). Below 10^7 this is Spark's own
    cast. Older JVMs print some larger values with extra digits, so those are
    formatted here.
    """
    f = _c(x).cast("float")
    large = (F.abs(f) >= 1e7) & (F.abs(f) < float("inf"))
    return F.when(large, _large_float_text(f)).otherwise(f.cast("string"))


def alert_sentence(created: Column | str, latitude: Column | str, longitude: Column | str,
                   danger: Column | str, survivors: Column | str) -> Column:
    """The sentence of an alert message.

    It has no singular form: one survivor reads "1 survivors.".
    """
    return F.concat(
        F.lit("Drone detected an event at "), local_datetime_text(created),
        F.lit(", coordinates "), float_text(latitude), F.lit(", "), float_text(longitude),
        F.lit(" with danger level "), _c(danger).cast("string"),
        F.lit(" and "), _c(survivors).cast("string"), F.lit(" survivors."),
    )

