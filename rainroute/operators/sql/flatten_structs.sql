SELECT uid, sdate, unnest(meta), readings FROM station_archive
