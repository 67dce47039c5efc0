FROM ${fact_attendances} WHERE arrival_ts > discharge_ts
