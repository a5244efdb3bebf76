"""Schema for the travel agency's 22 tables, covering travellers, groups, flights, hotels and payments."""

from tillroll.integrity.schema import (
    NOT_NEGATIVE,
    NOW,
    REQUIRED,
    Field,
    ForeignKey,
    Table,
    Unique,
    matches,
    max_bytes,
    max_characters,
    max_whole_digits,
    one_of,
    build_schema,
    in_range,
)

# Allowed values for enum columns. Ticket statuses are listed in lifecycle order: new, in progress, completed,
# cancelled.
HOTEL_CATEGORIES = ("not category", "*", "**", "***", "****", "*****")
VISA_OPTIONS = ("yes", "no")
TICKET_STATUSES = ("новый", "в работе", "завершён", "отменён")

# Validation patterns for contact details. An email's local part may use Latin or Cyrillic letters, but not both.
PHONE_PATTERN = "[0-9]{11}"
_LOCAL_PARTS = [
    f"[0-9{letters}][0-9{letters}.-]{{0,30}}[0-9{letters}]?"
    for letters in ("A-Za-z", "А-я")
]
EMAIL_PATTERN = rf"(?:{'|'.join(_LOCAL_PARTS)})@(?:[A-Za-z-]++\.)++[A-Za-z-]{{2,}}"

# Length and range limits for free-text columns and numeric codes.
_TEXT_RULES = (max_bytes(65_535),)
_CODE_RULES = (REQUIRED, NOT_NEGATIVE)
_SHORT_CODE_RULES = (REQUIRED, in_range(0, 4_294_967_295))
_SIGNED_CODE_RULES = (in_range(-2_147_483_648, 2_147_483_647),)

_DESCRIPTION_FIELD = Field("description", "string", "Description", _TEXT_RULES)


def _name_field(max_length: int, column: str = "name") -> Field:
    return Field(column, "string", "Name", (max_characters(max_length),))


def _bridge_table(name: str, comment: str, **fields_by_parent: Field) -> Table:
    """Define a many-to-many bridge table whose foreign keys block deletion of the referenced parent rows."""
    foreign_keys = tuple(
        ForeignKey(field.name, parent) for parent, field in fields_by_parent.items()
    )
    return Table(
        name, comment, tuple(fields_by_parent.values()), foreign_keys=foreign_keys
    )


TRAVELLERS = Table(
    "travellers",
    "Customers who travel",
    (
        Field("traveller_id", "bigint", "Traveller", (REQUIRED,)),
        Field("firstname", "string", "First name", (REQUIRED, max_characters(100))),
        Field("lastname", "string", "Last name", (max_characters(100),)),
        Field(
            "phone",
            "bigint",
            "Phone number",
            (REQUIRED, NOT_NEGATIVE, matches(PHONE_PATTERN)),
        ),
        Field(
            "email",
            "string",
            "Email address",
            (max_characters(100), matches(EMAIL_PATTERN)),
        ),
        Field("address", "string", "Postal address", _TEXT_RULES),
        Field("remark", "string", "Notes by the staff", _TEXT_RULES),
        Field("user_acquisition_channel", "int", "How the traveller found the agency"),
        Field("created_at", "timestamp_ntz", "Time of the sign-up", default=NOW),
        Field("updated_at", "timestamp_ntz", "Time of the last change", stamped=True),
    ),
    primary=True,
    numbered=True,
    unique=(Unique("phone"), Unique("email", ignore_case=True)),
    foreign_keys=(ForeignKey("user_acquisition_channel", "channels", cascade=True),),
)

HOTELS = Table(
    "hotels",
    "Hotels on offer",
    (
        Field("hotel_id", "bigint", "Hotel", (REQUIRED,)),
        Field("hotel_name", "string", "Name", (max_characters(300),)),
        Field("city", "int", "City"),
        Field("address", "string", "Postal address", _TEXT_RULES),
        Field("hotel_category", "string", "Stars", (one_of(*HOTEL_CATEGORIES),)),
        Field("food_type", "bigint", "Meal plan", _SHORT_CODE_RULES),
        Field("room_types", "bigint", "Kind of room", _SHORT_CODE_RULES),
        Field("hotel_description", "string", "Description", _TEXT_RULES),
    ),
    primary=True,
    numbered=True,
    foreign_keys=(
        ForeignKey("city", "cities", cascade=True),
        ForeignKey("food_type", "food_types", cascade=True),
        ForeignKey("room_types", "room_types", cascade=True),
    ),
)

TICKETS = Table(
    "tickets",
    "Trips sold",
    (
        Field("ticket_id", "bigint", "Ticket", (REQUIRED,)),
        Field("name_travel", "int", "Tour"),
        Field("ticket_issue_date", "timestamp_ntz", "Time of the sale", default=NOW),
        Field(
            "date_and_time_of_flight",
            "timestamp_ntz",
            "Time of the flight",
            (REQUIRED,),
        ),
        Field("client_id", "bigint", "Traveller", _CODE_RULES),
        Field("id_countries", "bigint", "Country of destination", _CODE_RULES),
        Field("id_airport_name", "bigint", "Airport of destination", _CODE_RULES),
        Field(
            "is_there_a_transplant",
            "bigint",
            "Stopover; null if the flight is direct",
            (NOT_NEGATIVE,),
        ),
        Field(
            "need_for_a_visa",
            "string",
            "Whether a visa is needed",
            (one_of(*VISA_OPTIONS),),
        ),
        Field("restrictions", "string", "Restrictions", _TEXT_RULES),
        Field("purpose_of_travel", "string", "Purpose of the trip", _TEXT_RULES),
        Field("hotel", "bigint", "Hotel", _CODE_RULES),
        Field("price", "decimal(14,2)", "Price", (REQUIRED, max_whole_digits(8))),
        Field("bonus_program", "bigint", "Bonus programme"),
        Field("payment_methods", "bigint", "Main payment method", _CODE_RULES),
    ),
    primary=True,
    numbered=True,
    foreign_keys=(
        ForeignKey("client_id", "travellers", cascade=True),
        ForeignKey("id_countries", "countries", cascade=True),
        ForeignKey("id_airport_name", "airports", cascade=True),
        ForeignKey("hotel", "hotels", cascade=True),
        ForeignKey("name_travel", "tours", cascade=True),
    ),
)

_TICKET_ID_FIELD = Field("id_ticket", "bigint", "Ticket", _CODE_RULES)
_GROUP_ID_FIELD = Field("id_group", "bigint", "Group", _CODE_RULES)
_COUNTRY_ID_FIELD = Field("id_countries", "bigint", "Country", _CODE_RULES)
_AIRPORT_ID_FIELD = Field("id_airport_name", "bigint", "Airport", _CODE_RULES)

STATUSES = Table(
    "ticket_statuses",
    "The statuses that a ticket has had",
    (
        _TICKET_ID_FIELD,
        Field("status_name", "string", "Status", (one_of(*TICKET_STATUSES),)),
    ),
    foreign_keys=(ForeignKey("id_ticket", "tickets"),),
)

TRAVEL_SCHEMA = build_schema(
    Table(
        "channels",
        "Ways to find the agency",
        (Field("id", "bigint", "Channel", _SIGNED_CODE_RULES), _name_field(1)),
    ),
    TRAVELLERS,
    Table(
        "traveller_groups",
        "Parties that fly together",
        (_GROUP_ID_FIELD, _name_field(200)),
        numbered=True,
    ),
    _bridge_table(
        "group_members",
        "Who is in which group",
        traveller_groups=_GROUP_ID_FIELD,
        travellers=Field("id_client", "bigint", "Traveller", _CODE_RULES),
    ),
    Table(
        "countries",
        "Countries",
        (Field("id", "bigint", "Country", _CODE_RULES), _name_field(200)),
        numbered=True,
    ),
    Table(
        "airports",
        "Airports",
        (Field("id", "bigint", "Airport", _CODE_RULES), _name_field(200)),
        numbered=True,
    ),
    _bridge_table(
        "country_airports",
        "Which airports serve a country",
        countries=_COUNTRY_ID_FIELD,
        airports=_AIRPORT_ID_FIELD,
    ),
    Table(
        "payment_methods",
        "Ways to pay",
        (Field("id", "bigint", "Payment method", _SIGNED_CODE_RULES), _name_field(100)),
    ),
    Table(
        "transfers",
        "Places for a stopover",
        (
            Field("id", "bigint", "Stopover", _CODE_RULES),
            Field("transfer_in_the_country", "bigint", "Country", _CODE_RULES),
            Field("transfer_in_the_airport", "bigint", "Airport", _CODE_RULES),
        ),
        numbered=True,
        foreign_keys=(
            ForeignKey("transfer_in_the_country", "countries"),
            ForeignKey("transfer_in_the_airport", "airports"),
        ),
    ),
    Table(
        "cities",
        "Cities with hotels",
        (Field("id", "bigint", "City", _SIGNED_CODE_RULES), _name_field(200)),
    ),
    Table(
        "food_types",
        "Meal plans",
        (
            Field("id", "bigint", "Meal plan", _SHORT_CODE_RULES),
            _name_field(100),
            _DESCRIPTION_FIELD,
        ),
        numbered=True,
    ),
    Table(
        "room_counts",
        "Sizes of suites",
        (Field("id", "bigint", "Number of rooms", _SIGNED_CODE_RULES),),
    ),
    Table(
        "room_types",
        "Kinds of room",
        (
            Field("id", "bigint", "Kind of room", _SHORT_CODE_RULES),
            _name_field(100, "title"),
            Field("number_of_rooms", "bigint", "Number of rooms", _SIGNED_CODE_RULES),
            _DESCRIPTION_FIELD,
        ),
        numbered=True,
        foreign_keys=(ForeignKey("number_of_rooms", "room_counts", cascade=True),),
    ),
    HOTELS,
    Table(
        "photos",
        "The photo library",
        (
            Field("id", "bigint", "Photo"),
            Field("photo_link", "string", "Link", (max_characters(200),)),
        ),
    ),
    Table(
        "tours",
        "Tours on offer",
        (
            Field("id", "bigint", "Tour", _SIGNED_CODE_RULES),
            _name_field(350, "title"),
            _DESCRIPTION_FIELD,
            Field("special_notes", "string", "Special notes", _TEXT_RULES),
            Field("a_photo", "bigint", "Cover photo"),
        ),
    ),
    _bridge_table(
        "tour_photos",
        "Which photos show a tour",
        photos=Field("id_photo_bank", "bigint", "Photo"),
        tours=Field("id_tour", "bigint", "Tour", _SIGNED_CODE_RULES),
    ),
    Table(
        "bonus_programs",
        "Bonus programmes",
        (
            Field("id", "bigint", "Programme"),
            _name_field(250, "title"),
            _DESCRIPTION_FIELD,
        ),
    ),
    TICKETS,
    _bridge_table(
        "ticket_payments",
        "The ways in which a ticket was paid",
        payment_methods=Field(
            "id_payment_methods", "bigint", "Payment method", _SIGNED_CODE_RULES
        ),
        tickets=_TICKET_ID_FIELD,
    ),
    STATUSES,
    _bridge_table(
        "ticket_bonuses",
        "The programmes that a ticket counts for",
        tickets=_TICKET_ID_FIELD,
        bonus_programs=Field("id_bonus_program", "bigint", "Programme"),
    ),
)

# The four tables loaded from their own source files, with only the foreign keys between them.
BOOKINGS_SCHEMA = build_schema(TRAVELLERS, HOTELS, TICKETS, STATUSES)

# Columns overwritten when a traveller record is edited.
PERSONAL_COLUMNS = (
    "firstname",
    "lastname",
    "phone",
    "email",
    "address",
    "remark",
    "user_acquisition_channel",
)
