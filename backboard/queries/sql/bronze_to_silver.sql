WITH landed AS ${bronze_scan}
FROM ${cleaned_events}
