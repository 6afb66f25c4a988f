FROM newest_3
