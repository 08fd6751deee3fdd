from tests.support import collect_tuples, write_tables
from voltlake.plans.maps import map_points


def test_map_points(spark, tmp_path):
    sites = [
        {
            "poi_uuid": "a",
            "title": " <b>\n",
            "country_code": "DE",
            "latitude": 0.1 + 0.2,
            "longitude": 200.0,
        },
        {"poi_uuid": "b", "latitude": 1.0},
    ]
    assert collect_tuples(
        map_points(spark, write_tables(tmp_path, stored_pois=sites))
    ) == [
        ("a", [200.0, 0.1 + 0.2], " <b>\n\nCountry: DE", "0.30000000000000004, 200.0"),
        ("b", None, "\nCountry: ", None),
    ]
