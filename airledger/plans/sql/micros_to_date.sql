SELECT Year_Month_Day_Micros AS date_micros, FlightDate FROM decoded_reports WHERE feed = 'main'
