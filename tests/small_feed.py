"""A made-up feed of two bus routes, a minibus and a ferry, with one of each fault that jobs must handle."""


def table(columns, *rows):
    """Rows as text with their lineage; a row gives its file, its number and the leading columns."""
    names = columns.split()
    ddl = ", ".join(f"{c} string" for c in names) + ", source_file string, source_row bigint"
    return [(*values, *[None] * (len(names) - len(values)), file, number) for file, number, *values in rows], ddl


DAYS = "monday tuesday wednesday thursday friday saturday sunday"
FEED = {
    "operator_records": table(
        "company_code company_namee company_namec company_names description last_update_date",
        ("COMPANY_CODE.xml", 1, " ab", " Acme  Buses "), ("COMPANY_CODE.xml", 2, "AB", "Later name"), ("COMPANY_CODE.xml", 3, "FX", "Far Ferries"),
    ),
    "route_records": table(
        "route_id company_code route_namee route_type special_type journey_time loc_start_namee loc_start_namec loc_start_names "
        "loc_end_namee loc_end_namec loc_end_names district full_fare service_mode hyperlink_e hyperlink_c hyperlink_s last_update_date route_namec route_names",
        ("ROUTE_BUS.xml", 1, "1", "AB", "1A", "1", "0", "25", "Pier", "碼頭", "码头", "Hill", "山", "山"),
        ("ROUTE_BUS.xml", 2, " 2 ", "ab ", "N2", "1", "1", "", "Hill"), ("ROUTE_BUS.xml", 3, "7", "AB", "7"),
        ("ROUTE_GMB.xml", 1, "7", "ZZ", "7M"), ("ROUTE_FERRY.xml", 1, "3", "FX", "F", "1", "0", "x"),
    ),
    "stop_records": table(
        "stop_id stop_type x y stop_namee stop_namec stop_names last_update_date",
        ("STOP_BUS.xml", 1, "1", "1", "836694", "819070"), ("STOP_BUS.xml", 2, "2 ", "1", "837000", "819500"), ("STOP_BUS.xml", 3, "3", "1", "0", ""),
        ("STOP_BUS.xml", 4, "3", "1", "838000", "820000"), ("STOP_FERRY.xml", 1, "1", "1", "830000", "815000"), ("STOP_FERRY.xml", 2, ""),
    ),
    "route_stop_records": table(
        "route_id route_seq stop_seq stop_id stop_namee stop_namec stop_names stop_pick_drop last_update_date",
        ("RSTOP_BUS.xml", 1, "1", "1", "1", "1", " Pier  Road ", "碼頭道"), ("RSTOP_BUS.xml", 2, "1", "1", "2", "2", "Market"),
        ("RSTOP_BUS.xml", 3, "1", "1", "4", "3", "Hill"), ("RSTOP_BUS.xml", 4, "1", "2", "1", "3"), ("RSTOP_BUS.xml", 5, "1", "2", "2", "1"),
        ("RSTOP_BUS.xml", 6, "2", "1", "1", "1"), ("RSTOP_BUS.xml", 7, "2", "1", "2", "99"), ("RSTOP_BUS.xml", 8, "8", "1", "1", "1"),
        ("RSTOP_GMB.xml", 1, "7", "1", "1", "4"), ("RSTOP_FERRY.xml", 1, "3", "1", "1", "1", "Pier"), ("RSTOP_FERRY.xml", 2, "3", "1", "2", "1"),
    ),
    "fare_records": table(
        "route_id route_seq on_seq off_seq price day_code last_update_date",
        ("FARE_BUS.xml", 1, "001", "1", "1", "2", "5.5", "1"), ("FARE_BUS.xml", 2, "1", "1", "1", "2", "4.9", "2"),
        ("FARE_BUS.xml", 3, "1", "1", "1", "3", "4.9", "1"), ("FARE_BUS.xml", 4, "1", "2", "1", "2", "3", "1"),
        ("FARE_BUS.xml", 5, "8", "1", "1", "2", "9", "1"), ("FARE_BUS.xml", 6, "2", "1", "1", "2", "free", "1"), ("FARE_FERRY.xml", 1, "3", "1", "1", "2", "20", "1"),
    ),
    "calendar_records": table(
        f"service_id {DAYS} start_date end_date", ("calendar.txt", 1, "10", *"1111100", "20260101", "20261231"), ("calendar.txt", 2, "10", *"1111111", "20260101", "20271231"),
    ),
    "trip_records": table(
        "route_id service_id trip_id",
        ("trips.txt", 1, "1", "10", "1-OUT-10-0600"), ("trips.txt", 2, "1", "10", "1_2_10_0700"), ("trips.txt", 3, "7", "10", "7-1-10-0600"),
        ("trips.txt", 4, "50", "10", "50-1-10-0600"), ("trips.txt", 5, "1", "10", "1-X-10-0600"), ("trips.txt", 6, "2", "10", "2-2-10-0600"), ("trips.txt", 7, "1", "10", "1-1-10-0615"),
    ),
    "frequency_records": table(
        "trip_id start_time end_time headway_secs",
        ("frequencies.txt", 1, "1-OUT-10-0600", "06:00:00", "09:00:00", "600"), ("frequencies.txt", 2, "1-1-10-0615", "06:00:00", "09:00:00", "480"),
        ("frequencies.txt", 3, "1_2_10_0700", "07:00:00", "25:00:00", "900"), ("frequencies.txt", 4, "7-1-10-0600", "06:00:00", "09:00:00", "300"),
        ("frequencies.txt", 5, "50-1-10-0600", "06:00:00", "09:00:00", "300"), ("frequencies.txt", 6, "1-X-10-0600", "06:00:00", "09:00:00", "300"),
        ("frequencies.txt", 7, "2-2-10-0600", "06:00:00", "09:00:00", "300"), ("frequencies.txt", 8, "gone", "06:00:00", "09:00:00", "300"),
    ),
}
