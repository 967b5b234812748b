"""Column lists and types of the staging, fact and audit tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
SUM_MONEY = T.DecimalType(20, 2)

GUEST_COLUMNS = [
    "guest_id", "first_name", "last_name", "gender", "date_of_birth", "email",
    "phone_number", "address_line1", "address_line2", "city", "state", "country",
    "id_proof_type", "id_proof_number", "registration_date", "load_timestamp",
    "ingest_seq",
]
GUEST_TEXT_COLUMNS = [
    "first_name", "last_name", "gender", "email", "phone_number", "address_line1",
    "address_line2", "city", "state", "country", "id_proof_type", "id_proof_number",
]

ROOM_COLUMNS = [
    "room_id", "room_type", "floor_number", "bed_type", "base_rate", "room_status",
    "max_occupancy", "amenities", "last_cleaned_date", "load_timestamp", "ingest_seq",
]
ROOM_TEXT_COLUMNS = ["room_type", "bed_type", "room_status", "amenities"]

# The fourteen data columns of a stay, in feed-file order.
STAY_DATA_COLUMNS = [
    "stay_id", "guest_id", "room_id", "checkin_ts", "checkout_ts", "booking_source",
    "number_of_guests", "room_rate", "extra_charges", "discount_amount",
    "total_amount", "payment_mode", "status", "last_updated",
]
STAY_COLUMNS = STAY_DATA_COLUMNS + ["load_timestamp", "ingest_seq"]

STAY_TYPES = {
    "stay_id": T.LongType(), "guest_id": T.LongType(), "room_id": T.LongType(),
    "checkin_ts": T.TimestampNTZType(), "checkout_ts": T.TimestampNTZType(),
    "booking_source": T.StringType(), "number_of_guests": T.LongType(),
    "room_rate": MONEY, "extra_charges": MONEY, "discount_amount": MONEY,
    "total_amount": MONEY, "payment_mode": T.StringType(), "status": T.StringType(),
    "last_updated": T.DateType(),
}

# Header names of the stay feed files, in the same order as STAY_DATA_COLUMNS.
STAY_HEADER_NAMES = [
    "StayID", "GuestID", "RoomID", "CheckinDateTime", "CheckoutDateTime",
    "BookingSource", "NumberOfGuests", "RoomRate", "ExtraCharges",
    "DiscountAmount", "TotalAmount", "PaymentMode", "Status", "LastUpdated",
]

# Header name and type of each column of the guest and room extracts.
GUEST_EXTRACT = {
    "guest_id": ("GuestID", "bigint"), "first_name": ("FirstName", "string"), "last_name": ("LastName", "string"),
    "gender": ("Gender", "string"), "date_of_birth": ("DateOfBirth", "date"), "email": ("Email", "string"),
    "phone_number": ("PhoneNumber", "string"), "address_line1": ("AddressLine1", "string"),
    "address_line2": ("AddressLine2", "string"), "city": ("City", "string"), "state": ("State", "string"),
    "country": ("Country", "string"), "id_proof_type": ("IDProofType", "string"),
    "id_proof_number": ("IDProofNumber", "string"), "registration_date": ("RegistrationDate", "date"),
}
ROOM_EXTRACT = {
    "room_id": ("RoomID", "bigint"), "room_type": ("RoomType", "string"), "floor_number": ("FloorNumber", "bigint"),
    "bed_type": ("BedType", "string"), "base_rate": ("BaseRate", "decimal(10,2)"), "room_status": ("RoomStatus", "string"),
    "max_occupancy": ("MaxOccupancy", "bigint"), "amenities": ("Amenities", "string"),
    "last_cleaned_date": ("LastCleanedDate", "date"),
}

FACT_COLUMNS = [
    "stay_id", "guest_id", "guest_full_name", "gender", "email", "city", "country",
    "room_id", "room_type", "bed_type", "floor_number", "amenities", "checkin_ts",
    "checkout_ts", "stay_duration_hours", "stay_duration_days", "booking_source",
    "number_of_guests", "room_rate", "extra_charges", "discount_amount",
    "total_amount", "payment_mode", "status", "last_updated", "etl_load_timestamp",
]

AUDIT_COLUMNS = [
    "audit_id", "stay_id", "operation_type", "changed_at", "changed_by",
    "old_status", "new_status", "old_total_amount", "new_total_amount",
]

AUDIT_SCHEMA = T.StructType([
    T.StructField("audit_id", T.LongType()),
    T.StructField("stay_id", T.LongType()),
    T.StructField("operation_type", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("changed_by", T.StringType()),
    T.StructField("old_status", T.StringType()),
    T.StructField("new_status", T.StringType()),
    T.StructField("old_total_amount", MONEY),
    T.StructField("new_total_amount", MONEY),
])

_COLUMN_TYPES = {
    **{c: T.StringType() for c in GUEST_COLUMNS + ROOM_COLUMNS + FACT_COLUMNS},
    **STAY_TYPES,
    "guest_id": T.LongType(), "room_id": T.LongType(), "floor_number": T.LongType(),
    "max_occupancy": T.LongType(), "ingest_seq": T.LongType(), "base_rate": MONEY,
    "date_of_birth": T.DateType(), "registration_date": T.DateType(), "last_cleaned_date": T.DateType(),
    "load_timestamp": T.TimestampNTZType(), "etl_load_timestamp": T.TimestampNTZType(),
    "stay_duration_hours": MONEY, "stay_duration_days": MONEY,
}


def _typed(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, _COLUMN_TYPES[c]) for c in columns])


# The tables that loads keep and SQL users see.
TABLE_SCHEMAS = {
    "stg_guest_master": _typed(GUEST_COLUMNS),
    "stg_room_master": _typed(ROOM_COLUMNS),
    "stg_checkin_checkout": _typed(STAY_COLUMNS),
    "guest_stay": _typed(FACT_COLUMNS),
    "guest_stay_audit": AUDIT_SCHEMA,
}

# Statuses that count a stay as in house.  Case matters.
IN_HOUSE_STATUSES = ["CheckedIn", "CheckedOut"]
