"""Contracts for the published tables: the schemas that consumers rely on, keys and partitioning."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from slotflow.operators.frames import parse_schema, keys_with_bucket
from slotflow.sources.tables import Partitioning, by_month


class TableContract(NamedTuple):
    """A table's schema and constraints. Every build checks ``key`` for duplicates and ``not_null`` for nulls."""

    key: tuple[str, ...]
    columns: str
    partition_by: Partitioning | None = None
    required: tuple[str, ...] = ()

    @property
    def not_null(self) -> tuple[str, ...]:
        return self.key + self.required


TABLE_CONTRACTS = {
    "dim_calendar": TableContract(("date_key",), "date_key date"),
    "dim_members": TableContract(
        ("member_id",),
        """member_id bigint, post_code string, city string, country string, labels string, roll string,
        is_club_member boolean, is_knltb_member boolean, gender string, current_type_of_membership string,
        current_membership_start_date date, inactive_type_of_membership string,
        former_membership_start_date date, active_products string, active_product_date date,
        inactive_products string, inactive_products_date date, additional_information string,
        reasons_for_cancellation string, reasons_for_cancellation_comment string, club_app_login_date date,
        services_current_year int, singles_level int, doubles_level int, padel_level int,
        ranking_singles double, ranking_doubles double, ranking_padel double, choice_of_membership string,
        volunteer_type string, birth_date date, member_since date, age int, age_group int,
        membership_length_in_months int""",
    ),
    "dim_coaches": TableContract(
        ("coach_id",),
        """coach_id string, first_name string, last_name string, full_name string, email string, phone string,
        hire_date date, years_at_club int, specialty string, certification_level string,
        hourly_rate decimal(6,2), is_active boolean""",
    ),
    "dim_tournaments": TableContract(
        ("tournament_id",),
        """tournament_id string, tournament_name string, start_date date, end_date date, duration_days bigint,
        is_multi_day boolean, category string, entry_fee decimal(6,2), max_participants int, season_year int""",
    ),
    "dim_products": TableContract(
        ("product_id",),
        """product_id string, product_name string, category string, brand string, unit_price decimal(8,2),
        is_rentable boolean, rental_fee decimal(6,2), stock_quantity int, is_service boolean,
        is_in_stock boolean""",
    ),
    "bridge_member_reservations": TableContract(
        ("reservation_id",),
        "reservation_id string, member_id bigint",
        required=("member_id",),
    ),
    "fct_reservations": TableContract(
        ("reservation_id",),
        """reservation_id string, venue_id bigint, reservation_date date, reservation_start timestamp_ntz,
        reservation_end timestamp_ntz, start_time string, end_time string, court_number int,
        reservation_type string, event_description string, duration_in_mins bigint""",
        by_month("reservation_date"),
    ),
    "fct_court_usage": TableContract(
        ("slot_key",),
        """slot_key string, reservation_id string, venue_id bigint, court_number int, reservation_date date,
        start_time string, end_time string, reservation_type string, event_description string,
        duration_in_mins bigint, is_winter_break boolean""",
        by_month("reservation_date"),
    ),
    "fct_daily_court_stats": TableContract(
        ("daily_court_key",),
        """daily_court_key string, venue_id bigint, court_number int, reservation_date date,
        booked_slots bigint, available_slots bigint, total_playable_slots bigint, booked_minutes bigint,
        available_minutes bigint, utilization_pct decimal(23,2)""",
        by_month("reservation_date", "venue_id"),
        required=("court_number", "reservation_date"),
    ),
    "fct_weather": TableContract(
        ("venue_id", "datetime"),
        """venue_id bigint, datetime timestamp_ntz, temperature double, thermal_sensation double,
        humidity double, precipitation double, snow double, wind_gust double, wind_speed double,
        solar_energy double, ideal_weather boolean""",
        by_month("datetime", "venue_id"),
    ),
    "fct_hourly_weather_usage": TableContract(
        ("venue_id", "reservation_date", "start_hour", "court_number"),
        """venue_id bigint, reservation_date date, start_hour int, court_number int, booked_slots bigint,
        available_slots bigint, utilization_pct decimal(23,2), temperature double, precipitation double,
        wind_speed double, ideal_weather boolean""",
        by_month("reservation_date", "venue_id"),
    ),
    "fct_reservation_events": TableContract(
        ("reservation_id",),
        """reservation_id string, venue_id bigint, reservation_date date, court_number int, start_time string,
        end_time string, duration_in_mins bigint, day_of_week int, day_of_week_name string, start_hour int,
        member_id bigint, gender string, age_group int, city string, current_type_of_membership string,
        is_club_member boolean, is_knltb_member boolean""",
        by_month("reservation_date", "venue_id"),
        required=("court_number", "reservation_date"),
    ),
    "fct_lessons": TableContract(
        ("lesson_id",),
        """lesson_id string, lesson_date date, start_time string, start_hour int, day_of_week int,
        day_of_week_name string, is_weekend boolean, duration_minutes int, lesson_type string,
        skill_level string, price decimal(7,2), status string, is_cancelled boolean, court_id string,
        court_number int, coach_id string, coach_name string, coach_specialty string, member_id string,
        gender string, age_group int, city string, current_type_of_membership string,
        created_at timestamp_ntz""",
    ),
    "fct_tournament_entries": TableContract(
        ("entry_id",),
        """entry_id string, tournament_id string, tournament_name string, tournament_category string,
        season_year int, registration_date date, seed int, entry_fee_paid decimal(6,2), final_placement string,
        is_champion boolean, member_id string, gender string, age_group int, city string""",
    ),
    "fct_matches": TableContract(
        ("match_id",),
        """match_id string, tournament_id string, tournament_name string, tournament_category string,
        season_year int, round_name string, match_date date, start_time string, duration_minutes int,
        court_id string, court_number int, player1_member_id string, player2_member_id string,
        winner_member_id string, winner_is_player1 boolean, score string, sets_played bigint""",
    ),
    "fct_invoices": TableContract(
        ("invoice_id",),
        """invoice_id string, member_id string, gender string, age_group int, city string,
        current_type_of_membership string, invoice_date date, due_date date, paid_date date, days_to_pay int,
        total_amount decimal(10,2), status string, is_paid boolean, is_overdue boolean, payment_method string""",
    ),
    "fct_invoice_line_items": TableContract(
        ("line_item_id",),
        """line_item_id string, invoice_id string, invoice_date date, member_id string, category string,
        description string, quantity int, unit_amount decimal(8,2), line_amount decimal(10,2)""",
    ),
    "fct_sales_transactions": TableContract(
        ("transaction_id",),
        """transaction_id string, transaction_date date, member_id string, gender string, age_group int,
        city string, product_id string, product_name string, product_category string, product_brand string,
        quantity int, unit_price decimal(8,2), discount_pct decimal(4,2), gross_amount decimal(14,2),
        net_amount decimal(10,2)""",
    ),
    "fct_equipment_rentals": TableContract(
        ("rental_id",),
        """rental_id string, member_id string, gender string, age_group int, city string, product_id string,
        product_name string, product_category string, rental_date date, return_date date,
        rental_duration_days int, rental_fee decimal(6,2), late_fee decimal(6,2), total_fee decimal(7,2),
        was_returned boolean""",
    ),
}


def select_published_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Select the published columns in order, plus any ``BUCKET_COLUMN``. Types are not cast; writers validate them."""
    return df.select(
        keys_with_bucket(df, parse_schema(TABLE_CONTRACTS[table_name].columns).names)
    )
