"""Declared schemas of the landed tables, used where a reader cannot infer (streams)."""

from __future__ import annotations

PHOTO = ("struct<id:bigint,sol:bigint,camera:struct<id:bigint,name:string,rover_id:bigint,"
         "full_name:string>,img_src:string,earth_date:string,rover:struct<id:bigint,"
         "name:string,landing_date:string,launch_date:string,status:string>>")

LANDED = {
    "neo_lines": "feed_date string, line string, landed_at timestamp, source_file string",
    "mars_pages": (f"response_id bigint, earth_date string, page int, landed_at timestamp, "
                   f"photos array<{PHOTO}>"),
    "mars_manifest": ("id bigint, earth_date string, s3_path string, content_type string, "
                      "image_url string, stored_at timestamp"),
    "apod_responses": ("request_id bigint, start_date string, end_date string, "
                       "requested_at timestamp, http_status int, body string"),
    "apod_manifest": ("date string, filename string, s3_path string, media_type string, "
                      "image_url string, stored_at timestamp"),
    "image_files": "path string, modification_time timestamp, length bigint, content binary",
    "mosaic_requests": "request_id bigint, requested_at timestamp, grid_size int, image binary",
}
