-- Missing counts filled with '0', missing unspecified with 'Desconocido'.
SELECT source_file, line_no, year, month, nationality, iso_code,
       coalesce(female, '0') AS female, coalesce(male, '0') AS male,
       coalesce(unspecified, 'Desconocido') AS unspecified, coalesce(total, '0') AS total, lat_lon
FROM arrivals_raw
